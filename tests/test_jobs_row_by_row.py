"""Jobs without SQL checked against plain-Python versions on the sample tables."""

import json
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from spark_enrich.plans import lookups, organizations

ROOTS = ("sf0.01", "odd")


@pytest.fixture(params=ROOTS)
def root(request, data_root):
    return str(data_root / request.param)


def _canon(v):
    return json.dumps(v, sort_keys=True, default=str)


def _row_dict(row):
    return row.asDict(recursive=True) if row is not None else None


def test_lookup_details(spark, root):
    table = bf.detail_table(root)
    want = Counter()
    for page, _pos, node in bf.company_nodes(root):
        url = bf.url_of(bf.as_text(node.get("path")))
        entry = table.get(url) if url else None
        det = bf.detail_record(entry[1]) if entry and entry[1] is not None else None
        want[(page["page_id"], bf.as_text(node.get("_id")), bf.as_text(node.get("path")), _canon(det))] += 1
    got = Counter(
        (r.page_id, r.company_id, r.path, _canon(_row_dict(r.details))) for r in lookups.lookup_details(spark, root).collect()
    )
    assert got == want


def test_lookup_array_elements(spark, root):
    funds = bf.fund_table(root)
    want = {}
    for page, pos, node in bf.company_nodes(root):
        links = bf.fund_links(node)
        if links is None:
            value = None
        else:
            value = []
            for link in links:
                link = link or {"path": None, "title": None}
                url = bf.url_of(link["path"])
                hit = funds.get(url) if url else None
                if hit and hit[0]:
                    value.append(hit[1])
                else:
                    value.append({f: (link["title"] if f == "title" else None) for f in bf.FUND_FIELDS})
        want[(page["page_id"], pos)] = (bf.as_text(node.get("_id")), _canon(value))
    got = {(r.page_id, r.pos): (r.company_id, _canon([_row_dict(e) for e in r.fundData] if r.fundData is not None else None))
           for r in lookups.lookup_array_elements(spark, root).collect()}
    assert got == want


def test_flatten_rich_text(spark, root):
    want = {}
    for r in bf.rows(root, "detail_responses"):
        if r["status"] != 200:
            continue
        page = bf.dig(bf.loads_object(r["body"]), "result", "data", "sanityCompanyPage")
        if isinstance(page, dict):
            raw = page.get("_rawBody")
            want[r["fetch_id"]] = (r["url"], bf.flatten_text(raw if isinstance(raw, list) else None))
    got = {r.fetch_id: (r.url, r.description) for r in lookups.flatten_rich_text(spark, root).collect()}
    assert got == want


def test_flatten_company_details(spark, root):
    want = {}
    for url, (r, page) in bf.detail_table(root).items():
        if page is None:
            want[url] = (r["fetch_id"], False, None, None, None, None)
        else:
            d = bf.detail_record(page)
            want[url] = (r["fetch_id"], True, (d["slug"] or {}).get("current"), d["website"],
                         len(d["board"]) if d["board"] is not None else None, d["detailedDescription"])
    got = {r.url: tuple(r)[1:] for r in lookups.flatten_company_details(spark, root).collect()}
    assert got == want


def test_field_drift_report(spark, root):
    counts = defaultdict(int)
    sources = (("organizations", "org_lines", bf.ORG_FIELDS), ("funding", "funding_lines", bf.FUNDING_FIELDS))
    for source, table, fields in sources:
        for r in bf.rows(root, table):
            d = bf.loads_object(r["line"])
            for k in set(d or {}):
                if k not in fields:
                    counts[(source, k, tuple(fields))] += 1
    for _p, _pos, node in bf.company_nodes(root):
        for k in set(node):
            if k not in bf.COMPANY_FIELDS:
                counts[("companies", k, tuple(bf.COMPANY_FIELDS))] += 1
    want = {(s, k, "wrong_case" if k.lower() in {f.lower() for f in fields} else "unknown", n)
            for (s, k, fields), n in counts.items()}
    got = {tuple(r) for r in organizations.field_drift_report(spark, root).collect()}
    assert got == want


def test_attach_funding_rounds(spark, root):
    titles = {t.lower() for _c, t in bf.company_titles(root) if t is not None}
    matched = {o["uuid"] for o in bf.organizations(root)
               if o["uuid"] is not None and o["name"] is not None and o["name"].lower() in titles}
    rounds = defaultdict(set)
    for r in bf.funding_rounds(root):
        rec = (r["uuid"], r["announced_on"], r["investment_type"], r["investor_count"])
        rounds[r["org_uuid"]].add(rec)

    def key(rec):
        return (rec[1] is None, rec[1] or "", rec[0] is None, rec[0] or "")

    want = {}
    for u in matched:
        ordered = sorted(rounds.get(u, set()), key=key)
        want[u] = (len(ordered), [list(x) for x in ordered])
    got = {r.org_uuid: (r.n_rounds, [[x.uuid, x.announced_on, x.investment_type, x.investor_count] for x in r.rounds])
           for r in organizations.attach_funding_rounds(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k, (_n, rs) in want.items():
        assert [key(x) for x in got[k][1]] == [key(x) for x in rs]
        assert Counter(map(tuple, got[k][1])) == Counter(map(tuple, rs))


def test_dedupe_organization_lines(spark, root):
    want = Counter(tuple(o[f] for f in bf.ORG_FIELDS) for o in bf.organizations(root))
    got = {tuple(r)[:-1]: r.n_copies for r in organizations.dedupe_organization_lines(spark, root).collect()}
    assert got == dict(want)


def test_normalized_outputs_and_compare(spark, root):
    orgs = [bf.gson_like({f: o[f] for f in bf.ORG_FIELDS}) for o in bf.organizations(root)]
    got = Counter(r.line for r in organizations.normalize_organizations(spark, root).collect())
    assert got == Counter(orgs)
    rounds = [bf.gson_like({f: r[f] for f in bf.FUNDING_FIELDS}) for r in bf.funding_rounds(root)]
    for job in (organizations.normalize_funding_rounds, organizations.sink_json_lines, organizations.sink_gzip_json):
        assert Counter(r.line for r in job(spark, root).collect()) == Counter(rounds)
    left = Counter(r["line"] for r in bf.rows(root, "org_lines"))
    right = Counter(orgs)
    want = {line: (left[line], right[line]) for line in set(left) | set(right) if left[line] != right[line]}
    got = {r.line: (r.n_left, r.n_right) for r in organizations.compare_datasets(spark, root).collect()}
    assert got == want


def test_parse_json_records(spark, root):
    want = Counter()
    for r in bf.rows(root, "org_lines"):
        d = bf.loads_object(r["line"])
        if d is None:
            want[(r["source_file"],) + (None,) * 11 + (False, r["line"])] += 1
        else:
            want[(r["source_file"],) + tuple(bf.as_text(d.get(f)) for f in bf.ORG_FIELDS) + (True, None)] += 1
    got = Counter(tuple(r) for r in organizations.parse_json_records(spark, root).collect())
    assert got == want


def test_fund_payload_jobs(spark, root):
    want_json, want_cols = {}, {}
    for r in bf.rows(root, "fund_responses"):
        if r["status"] != 200 or bf.loads_object(r["body"]) is None:
            continue
        rec = bf.dig(bf.loads_object(r["body"]), "result", "data", "sanityFund")
        fields = {f: bf.as_text(rec.get(f)) for f in bf.FUND_FIELDS} if isinstance(rec, dict) else None
        want_json[r["fetch_id"]] = bf.gson_like(fields) if fields is not None else None
        want_cols[r["fetch_id"]] = (r["url"], fields is not None) + tuple(
            (fields or {}).get(f) for f in bf.FUND_FIELDS)
    assert {r.fetch_id: r.json for r in lookups.serialize_json(spark, root).collect()} == want_json
    assert {r.fetch_id: tuple(r)[1:] for r in lookups.unwrap_envelope(spark, root).collect()} == want_cols


COUNTRY_CODES = {
    "China": "CHN", "Denmark": "DNK", "Finland": "FIN", "France": "FRA", "Germany": "DEU", "India": "IND",
    "Netherlands": "NLD", "Norway": "NOR", "Poland": "POL", "Spain": "ESP", "Sweden": "SWE", "Switzerland": "CHE",
    "United Kingdom": "GBR", "United States": "USA",
}


