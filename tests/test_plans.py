"""Checks on physical plans: broadcasts where sizes allow, pruned scans, no Python in joins."""

import io
from contextlib import redirect_stdout

from spark_enrich.functions.json import serialize_json
from spark_enrich.operators import joins
from spark_enrich.plans import organizations
from spark_enrich.plans.inputs import organizations as parse_organizations
from spark_enrich.plans.inputs import read_company_nodes
from spark_enrich.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_semi_join_broadcasts_the_measured_key_set(spark, sf001):
    orgs = parse_organizations(read_table(spark, sf001, "org_lines", "line"))
    kept = joins.semi_join_ignore_case(orgs, "name", read_company_nodes(spark, sf001), "title")
    text = plan_text(kept)
    assert "BroadcastHashJoin LeftSemi" in text
    assert "SortMergeJoin" not in text


def test_organization_scan_reads_only_the_line_column(spark, sf001):
    text = plan_text(organizations.key_by_lowercase(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_filters_after_a_parse_do_not_rerun_the_parser(spark, sf001):
    from spark_enrich.plans.inputs import read_organizations

    text = plan_text(read_organizations(spark, sf001))
    details = text.split("\n\n")
    filters = [d for d in details if d.lstrip().split("\n")[0].split(" ", 1)[-1].startswith("Filter")]
    assert filters and all("from_json" not in f for f in filters)
    assert sum("from_json" in d for d in details if "Generate" in d.split("\n")[0]) == 1
