"""Plain-Python versions of the jobs, row by row, used as independent expected results.

They read the Parquet tables with pyarrow and follow the documented rules directly, so a
mismatch points at the Spark plan rather than at a shared helper.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

ORG_FIELDS = [
    "uuid", "name", "homepage_url", "country_code", "city", "founded_on", "short_description",
    "employee_count", "num_funding_rounds", "last_funding_on", "total_funding_usd",
]
FUND_FIELDS = ["path", "title", "preamble", "currency", "email", "heading", "indexing", "launchDate", "size", "status"]
URL_PREFIX, URL_SUFFIX = "https://portal.example/page-data", "page-data.json"


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def loads_object(text):
    try:
        d = json.loads(text)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


def as_text(v):
    """A JSON value read into a string field."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def dig(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def company_nodes(root: str):
    """(page row, pos, node dict) for every node of every parsable page."""
    out = []
    for page in rows(root, "company_pages"):
        doc = loads_object(page["body"])
        nodes = dig(doc, "result", "data", "allSanityCompanyPage", "nodes")
        if isinstance(nodes, list):
            for pos, node in enumerate(nodes):
                out.append((page, pos, node if isinstance(node, dict) else {}))
    return out


def organizations(root: str):
    out = []
    for r in rows(root, "org_lines"):
        d = loads_object(r["line"])
        if d is not None:
            out.append({f: as_text(d.get(f)) for f in ORG_FIELDS})
    return out


def latest_ok(root: str, table: str) -> dict:
    best = {}
    for r in rows(root, table):
        if r["status"] != 200:
            continue
        key = (r["fetched_at"], r["fetch_id"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r)
    return {u: v[1] for u, v in best.items()}


def url_of(path):
    return URL_PREFIX + path + URL_SUFFIX if isinstance(path, str) and path != "" else None


def flatten_text(raw_body):
    if raw_body is None:
        return None
    texts = []
    for block in raw_body:
        children = block.get("children") if isinstance(block, dict) else None
        if not isinstance(children, list):
            continue
        for ch in children:
            if isinstance(ch, dict) and ch.get("_type") == "span" and ch.get("text") is not None:
                texts.append(as_text(ch["text"]).replace("\n", " "))
    return " ".join(texts)


def detail_record(page):
    board = page.get("board")
    if isinstance(board, list):
        board = [
            {"title": as_text(m.get("title")), "name": as_text(m.get("name")),
             "person": ({"title": as_text(m["person"].get("title"))} if isinstance(m.get("person"), dict) else None)}
            if isinstance(m, dict) else None
            for m in board
        ]
    else:
        board = None
    slug = page.get("slug")
    raw = page.get("_rawBody")
    return {
        "slug": {"current": as_text(slug.get("current"))} if isinstance(slug, dict) else None,
        "website": as_text(page.get("website")),
        "board": board,
        "detailedDescription": flatten_text(raw if isinstance(raw, list) else None),
    }


def drop_nulls(v):
    if isinstance(v, dict):
        return {k: drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [drop_nulls(x) for x in v]
    return v


def gson_like(obj) -> str:
    text = json.dumps(drop_nulls(obj), separators=(",", ":"), ensure_ascii=False)
    for ch, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), ("=", "\\u003d"), ("'", "\\u0027")):
        text = text.replace(ch, esc)
    return text


def enrich_companies(root: str) -> list[str]:
    orgs_by_key = defaultdict(list)
    for o in organizations(root):
        if o["name"] is not None:
            orgs_by_key[o["name"].lower()].append(o)
    details = {}
    for url, r in latest_ok(root, "detail_responses").items():
        page = dig(loads_object(r["body"]), "result", "data", "sanityCompanyPage")
        details[url] = detail_record(page) if isinstance(page, dict) else None
    funds = {}
    for url, r in latest_ok(root, "fund_responses").items():
        doc = loads_object(r["body"])
        if doc is None:
            continue
        rec = dig(doc, "result", "data", "sanityFund")
        funds[url] = {f: as_text(rec.get(f)) for f in FUND_FIELDS} if isinstance(rec, dict) else None
    lines = []
    for page, _pos, node in company_nodes(root):
        flag = "true" if page["listing"] == "divestments" else "false"
        fund = node.get("fund")
        if isinstance(fund, list):
            fund_data = []
            for link in fund:
                link = link if isinstance(link, dict) else {}
                u = url_of(as_text(link.get("path")))
                if u is not None and u in funds:
                    fund_data.append(funds[u])
                else:
                    fund_data.append({"title": as_text(link.get("title"))})
        else:
            fund_data = None
        sdg = node.get("sdg")
        base = {
            "isDivestment": flag, "_id": as_text(node.get("_id")), "country": as_text(node.get("country")),
            "entryDate": as_text(node.get("entryDate")), "exitDate": as_text(node.get("exitDate")),
            "path": as_text(node.get("path")), "promotedSdg": as_text(node.get("promotedSdg")),
            "sdg": [{} for _ in sdg] if isinstance(sdg, list) else None,
            "sector": as_text(node.get("sector")), "title": as_text(node.get("title")),
            "topic": as_text(node.get("topic")),
        }
        u = url_of(base["path"])
        det = details.get(u) if u else None
        title = base["title"]
        matches = orgs_by_key.get(title.lower(), []) if title is not None else []
        for org in matches or [{}]:
            rec = dict(base, organizationData=org, organisationDetails=det, fundData=fund_data)
            lines.append(gson_like(rec))
    return lines


def normal_form(name):
    import unicodedata

    import regex

    if name is None:
        return None
    d = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    return regex.sub(r"[^\p{L}\p{N}]+", " ", d.lower()).strip()


def grams(form):
    if len(form) < 3:
        return {form}
    return {form[i:i + 3] for i in range(len(form) - 2)}


def company_titles(root):
    return [(as_text(node.get("_id")), as_text(node.get("title"))) for _p, _pos, node in company_nodes(root)]


def organization_clusters(root):
    orgs = [o for o in organizations(root) if o["uuid"] is not None]
    parent = {o["uuid"]: o["uuid"] for o in orgs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for o in orgs:
        keys = []
        if o["name"] is not None and o["name"].strip().lower() != "":
            keys.append(("name", o["name"].strip().lower()))
        if o["homepage_url"] is not None:
            keys.append(("home", o["homepage_url"]))
        for k in keys:
            if k in first_by_key:
                a, b = find(first_by_key[k]), find(o["uuid"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = o["uuid"]
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    out = {}
    for group in members.values():
        cid = min(group, key=lambda s: s.encode("utf-8"))
        for u in group:
            out[u] = (cid, len(group))
    return out


def fuzzy_pairs(root, threshold=0.8):
    titles = {t for _i, t in company_titles(root) if t is not None}
    orgs = {(o["uuid"], o["name"]) for o in organizations(root) if o["uuid"] is not None and o["name"] is not None}
    by_form = defaultdict(set)
    for u, n in orgs:
        by_form[normal_form(n)].add((u, n))
    out = {}
    for t in titles:
        gt = grams(normal_form(t))
        for form, members in by_form.items():
            go = grams(form)
            sim = len(gt & go) / len(gt | go)
            if sim >= threshold:
                for u, n in members:
                    out[(t, u, n)] = sim
    return out

FUNDING_FIELDS = ["uuid", "org_uuid", "org_name", "investor_count", "announced_on", "investment_type"]
COMPANY_FIELDS = ["isDivestment", "_id", "country", "entryDate", "exitDate", "fund", "path", "promotedSdg", "sdg",
                  "sector", "title", "topic", "organizationData"]


def funding_rounds(root):
    out = []
    for r in rows(root, "funding_lines"):
        d = loads_object(r["line"])
        if d is not None:
            out.append({f: as_text(d.get(f)) for f in FUNDING_FIELDS})
    return out


def fund_links(node):
    fund = node.get("fund")
    if not isinstance(fund, list):
        return None
    return [{"path": as_text(l.get("path")), "title": as_text(l.get("title"))} if isinstance(l, dict) else None
            for l in fund]


def detail_table(root):
    out = {}
    for url, r in latest_ok(root, "detail_responses").items():
        page = dig(loads_object(r["body"]), "result", "data", "sanityCompanyPage")
        out[url] = (r, page if isinstance(page, dict) else None)
    return out


def fund_table(root):
    out = {}
    for url, r in latest_ok(root, "fund_responses").items():
        doc = loads_object(r["body"])
        rec = dig(doc, "result", "data", "sanityFund")
        out[url] = (doc is not None, {f: as_text(rec.get(f)) for f in FUND_FIELDS} if isinstance(rec, dict) else None)
    return out
