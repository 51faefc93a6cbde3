"""Jobs over the organization and funding-round exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_enrich import schemas
from spark_enrich.functions.json import is_blank, serialize_json
from spark_enrich.operators import joins, records, sketches
from spark_enrich.operators.graph import connected_components
from spark_enrich.plans.inputs import (
    read_company_nodes,
    read_funding_rounds,
    read_organizations,
)
from spark_enrich.session import fresh_dir
from spark_enrich.sources import files
from spark_enrich.sources.files import read_json_lines_back, write_json_lines
from spark_enrich.sources.tables import read_table, spread


def parse_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Every organization line as typed columns, with ``ok`` and the text of bad lines."""
    lines = spread(read_table(spark, root, "org_lines", "source_file", "line"))
    return records.parse_json_records(lines, "line", schemas.ORGANIZATION, keep=["source_file"])


def key_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Organizations with ``key`` equal to their name, exactly."""
    orgs = read_organizations(spark, root)
    return records.key_by_column(orgs, "name", "key").select("key", "uuid", "name")


def key_by_lowercase(spark: SparkSession, root: str) -> DataFrame:
    """Organizations with ``key`` the lower-cased name, the record keeping its case."""
    orgs = read_organizations(spark, root)
    return records.key_by_lowercase(orgs, "name", "key").select("key", "uuid", "name")


def normalized_lines(recs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Compact JSON of each record over ``fields`` in order, nulls omitted, HTML escaped."""
    return recs.select(serialize_json(F.struct(*[F.col(f) for f in fields])).alias("line"))


def normalize_json_lines_files(
    spark: SparkSession, in_path: str, out_path: str, schema, *, compressed_input: bool = True
) -> str:
    """Rewrite JSON Lines files through ``schema`` into gzip JSON Lines at ``out_path``.

    Reads the files in place (gzip when ``compressed_input``), keeps the lines that are
    JSON objects, reads them by exact field name (unknown fields dropped, numbers as their
    decimal text) and writes each record as compact JSON with null fields omitted.
    """
    scan = files.scan_gzip_json if compressed_input else files.scan_json_lines
    lines = spread(scan(spark, in_path))
    recs = records.parsed_objects(lines, "line", schema, keep=[])
    out = normalized_lines(recs, tuple(f.name for f in schema.fields))
    return write_json_lines(out, out_path, compression="gzip")


def normalize_organizations_to(spark: SparkSession, root: str, out_path: str) -> str:
    """Rewrite the organization export through its schema as gzip JSON Lines at ``out_path``."""
    lines = normalized_lines(read_organizations(spark, root), schemas.ORGANIZATION_FIELDS)
    return write_json_lines(lines, out_path, compression="gzip")


def normalize_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The organization export as schema-clean JSON Lines, read back from the written files."""
    out = normalize_organizations_to(spark, root, fresh_dir(spark, "organizations"))
    return read_json_lines_back(spark, out)


def normalize_funding_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The funding-round export as schema-clean gzip JSON Lines, read back."""
    lines = normalized_lines(read_funding_rounds(spark, root), schemas.FUNDING_FIELDS)
    out = write_json_lines(lines, fresh_dir(spark, "funding-rounds"), compression="gzip")
    return read_json_lines_back(spark, out)


def sink_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Funding rounds written as exactly one uncompressed JSON Lines file, read back."""
    lines = normalized_lines(read_funding_rounds(spark, root), schemas.FUNDING_FIELDS)
    out = write_json_lines(lines, fresh_dir(spark, "funding-lines"), single_file=True)
    return read_json_lines_back(spark, out)


def sink_gzip_json(spark: SparkSession, root: str) -> DataFrame:
    """Funding rounds written as gzip JSON Lines (``.gz`` data files), read back."""
    lines = normalized_lines(read_funding_rounds(spark, root), schemas.FUNDING_FIELDS)
    out = write_json_lines(lines, fresh_dir(spark, "funding-gzip"), compression="gzip")
    return read_json_lines_back(spark, out)


def compare_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted differently in the raw organization export and its normalized form."""
    raw = read_table(spark, root, "org_lines", "line")
    normalized = normalized_lines(read_organizations(spark, root), schemas.ORGANIZATION_FIELDS)
    return records.compare_datasets(raw, normalized, "line")


def _split_lines(lines: DataFrame, source: str, schema) -> DataFrame:
    """Export lines with their parsed fields, a status and, for bad lines, the reason."""
    parsed = records.parse_json_records(lines, "line", schema, keep=["source_file", "line"])
    reason = (
        F.when(is_blank(F.col("line")), F.lit("blank"))
        .when(F.expr("try_parse_json(line)").isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
    return parsed.select(
        F.lit(source).alias("source"),
        "*",
        F.when(F.col("ok"), F.lit("parsed")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(~F.col("ok"), reason).alias("reason"),
    ).drop("ok", "corrupt")


def quarantine_malformed_lines_to(spark: SparkSession, root: str, out_path: str) -> str:
    """Split both exports into parsed records and quarantined lines under ``out_path``.

    Each export is parsed once and written partitioned by status, so
    ``<source>/status=parsed`` holds the typed records and ``<source>/status=quarantined``
    the lines that are not one JSON object, with their reason, apart from each other.
    """
    exports = (("organizations", "org_lines", schemas.ORGANIZATION), ("funding", "funding_lines", schemas.FUNDING))
    for source, table, schema in exports:
        lines = spread(read_table(spark, root, table, "source_file", "line"))
        split = _split_lines(lines, source, schema)
        split.write.mode("errorifexists").partitionBy("status").parquet(f"{out_path}/{source}")
    return out_path


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that are not one JSON object, with their source, file and reason.

    The lines are set apart from the parsed records (see
    :func:`quarantine_malformed_lines_to`) and read back from the quarantine folders.
    """
    out = quarantine_malformed_lines_to(spark, root, fresh_dir(spark, "quarantine"))
    parts = [
        spark.read.parquet(f"{out}/{source}")
        .where(F.col("status") == "quarantined")
        .select("source", "source_file", "line", "reason")
        for source in ("organizations", "funding")
    ]
    return parts[0].unionByName(parts[1])


def _name_keys(spark: SparkSession, root: str) -> DataFrame:
    orgs = read_organizations(spark, root)
    return orgs.select("uuid", F.lower(F.col("name")).alias("name_key")).where(F.col("name_key").isNotNull())


def hot_match_keys(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Name keys held by at least ``fraction`` of named organizations, with their counts.

    A frequent-items sketch proposes the candidates in one pass; they are then counted
    exactly, so no shuffle of all keys is needed.
    """
    hh = sketches.heavy_hitters(_name_keys(spark, root), "name_key", fraction)
    return hh.select("name_key", F.col("n").cast("bigint").alias("approx_lines"))


def duplicate_organization_names(spark: SparkSession, root: str) -> DataFrame:
    """Name keys shared by at least two distinct organizations, the cause of multiplied joins."""
    keys = _name_keys(spark, root)
    counts = keys.groupBy("name_key").agg(
        F.count_distinct(F.col("uuid")).alias("n_uuids"), F.count("*").alias("n_lines")
    )
    return counts.where(F.col("n_uuids") >= 2)


def dedupe_organization_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct organization records over all eleven fields, with the number of copies."""
    orgs = read_organizations(spark, root)
    return orgs.groupBy(*schemas.ORGANIZATION_FIELDS).agg(F.count("*").alias("n_copies"))


def approx_distinct_org_names(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct lower-cased names per country code (HyperLogLog++)."""
    orgs = read_organizations(spark, root).select("country_code", F.lower(F.col("name")).alias("name_key"))
    return sketches.approx_distinct_by_group(orgs, "country_code", "name_key", rsd=0.01, out_col="distinct_names")


def organization_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Organizations grouped into connected clusters through shared names or homepages."""
    orgs = read_organizations(spark, root).where(F.col("uuid").isNotNull())
    name_key = F.lower(F.trim(F.col("name")))
    by_name = orgs.where(name_key != "").select("uuid", F.concat(F.lit("name:"), name_key).alias("key"))
    by_home = orgs.where(F.col("homepage_url").isNotNull()).select(
        "uuid", F.concat(F.lit("home:"), F.col("homepage_url")).alias("key")
    )
    nodes = orgs.select("uuid").distinct()
    comps = connected_components(nodes, by_name.unionByName(by_home), node_col="uuid", key_col="key")
    return comps.select("uuid", F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def orphan_funding_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Funding rounds whose organization id is missing or names no known organization."""
    rounds = read_funding_rounds(spark, root).select(
        F.col("uuid").alias("round_uuid"), "org_uuid", "org_name"
    )
    known = read_organizations(spark, root).select(F.col("uuid").alias("__known")).where(
        F.col("__known").isNotNull()
    ).distinct()
    missing = rounds.where(F.col("org_uuid").isNull()).withColumn("reason", F.lit("no_org_uuid"))
    unknown = rounds.where(F.col("org_uuid").isNotNull()).join(
        known, F.col("org_uuid") == F.col("__known"), "left_anti"
    ).withColumn("reason", F.lit("unknown_org"))
    return missing.unionByName(unknown)


def left_join_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Funding rounds left-joined to organizations on the exact organization id."""
    rounds = read_funding_rounds(spark, root).select(F.col("uuid").alias("round_uuid"), "org_uuid", "org_name")
    orgs = read_organizations(spark, root).select(
        "uuid", F.col("name").alias("org_name_side"), "country_code"
    ).where(F.col("uuid").isNotNull())
    return joins.left_join_by_key(rounds, orgs, "org_uuid", "uuid")


_ROUND_FIELDS = ("uuid", "announced_on", "investment_type", "investor_count")


def attach_funding_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Ordered funding rounds of every organization whose name matches a company title."""
    companies = read_company_nodes(spark, root)
    orgs = read_organizations(spark, root)
    matched = joins.semi_join_ignore_case(orgs, "name", companies, "title")
    matched_ids = matched.select(F.col("uuid").alias("org_uuid")).where(F.col("org_uuid").isNotNull()).distinct()
    rounds = read_funding_rounds(spark, root).select("org_uuid", *_ROUND_FIELDS).distinct()
    relevant = rounds.join(matched_ids, "org_uuid", "left_semi")
    # Sort key puts nulls last: (is null, value) per field.
    item = F.struct(
        F.col("announced_on").isNull().alias("a_null"),
        F.col("announced_on").alias("a"),
        F.col("uuid").isNull().alias("u_null"),
        F.col("uuid").alias("u"),
        F.struct(*[F.col(c) for c in _ROUND_FIELDS]).alias("round"),
    )
    grouped = relevant.groupBy("org_uuid").agg(F.sort_array(F.collect_list(item)).alias("items"))
    grouped = grouped.select(
        F.col("org_uuid").alias("__g"), F.transform(F.col("items"), lambda x: x["round"]).alias("rounds")
    )
    out = matched_ids.join(grouped, F.col("org_uuid") == F.col("__g"), "left")
    empty = F.array().cast(grouped.schema["rounds"].dataType)
    rounds_col = F.coalesce(F.col("rounds"), empty)
    return out.select("org_uuid", F.size(rounds_col).alias("n_rounds"), rounds_col.alias("rounds"))


def _drift(keys: DataFrame, source: str, fields: tuple[str, ...]) -> DataFrame:
    known = F.array(*[F.lit(f) for f in fields])
    known_lower = F.array(*[F.lit(f.lower()) for f in fields])
    exploded = keys.select(F.explode(F.array_distinct(F.col("keys"))).alias("field"))
    unknown = exploded.where(~F.array_contains(known, F.col("field")))
    kind = F.when(F.array_contains(known_lower, F.lower(F.col("field"))), F.lit("wrong_case")).otherwise(
        F.lit("unknown")
    )
    return unknown.groupBy("field").agg(F.count("*").alias("n_records")).select(
        F.lit(source).alias("source"), "field", kind.alias("kind"), "n_records"
    )


def field_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields the schemas do not know, per source, flagging wrong-case spellings."""
    org_keys = read_table(spark, root, "org_lines", "line").select(F.json_object_keys("line").alias("keys"))
    fund_keys = read_table(spark, root, "funding_lines", "line").select(F.json_object_keys("line").alias("keys"))
    pages = read_table(spark, root, "company_pages", "body")
    raw_nodes = records.explode_json_path(pages, "body", schemas.LISTING_NODES_PATH, T.StringType(), keep=[])
    node_keys = raw_nodes.select(F.json_object_keys("element").alias("keys"))
    return (
        _drift(org_keys.where(F.col("keys").isNotNull()), "organizations", schemas.ORGANIZATION_FIELDS)
        .unionByName(_drift(fund_keys.where(F.col("keys").isNotNull()), "funding", schemas.FUNDING_FIELDS))
        .unionByName(_drift(node_keys.where(F.col("keys").isNotNull()), "companies", schemas.COMPANY_FIELDS))
    )


