import datetime


from spark_enrich.operators import lookups

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
URL = "https://portal.example/page-data{}page-data.json".format


def _responses(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, url string, status int, fetched_at timestamp, body string")


def test_latest_ok_response_prefers_latest_time_then_larger_id(spark):
    rows = [
        (1, "u1", 503, T0 + datetime.timedelta(hours=5), "x"),
        (2, "u1", 200, T0, "old"),
        (3, "u1", 200, T0 + datetime.timedelta(hours=1), "new"),
        (4, "u2", 200, T0, "a"),
        (5, "u2", 200, T0, "b"),
        (6, "u3", 404, T0, "gone"),
    ]
    got = {r.url: (r.fetch_id, r.body) for r in lookups.latest_ok_responses(_responses(spark, rows)).collect()}
    assert got == {"u1": (3, "new"), "u2": (5, "b")}
    hist = {r.url: (r.n_fetches, r.ok_fetch_id, r.last_status) for r in lookups.fetch_history(_responses(spark, rows)).collect()}
    assert hist == {"u1": (3, 3, 503), "u2": (2, 5, 200), "u3": (1, None, 404)}


FUND_OK = '{"result":{"data":{"sanityFund":{"path":"/f/a/","title":"Fund A","size":1200000000,"preamble":"p\\n\\nq"}}}}'
FUND_NULL = '{"result":{"data":{"sanityFund":null}}}'


def test_lookup_array_elements_keeps_order_repeats_stubs_and_nulls(spark):
    responses = _responses(spark, [
        (1, URL("/f/a/"), 200, T0, FUND_OK),
        (2, URL("/f/n/"), 200, T0, FUND_NULL),
        (3, URL("/f/cut/"), 200, T0, '{"result":{"da'),
        (4, URL("/f/err/"), 500, T0, "oops"),
    ])
    funds = lookups.fund_records(lookups.latest_ok_responses(responses))
    link = "struct<path:string,title:string>"
    companies = spark.createDataFrame([
        (1, 0, [("/f/a/", "A"), ("", "Stub"), ("/f/a/", "A again"), ("/f/n/", "N"), ("/f/cut/", "C"),
                ("/f/err/", "E"), (None, "NoPath"), ("/f/missing/", "M")]),
        (1, 1, None),
        (1, 2, []),
        (2, 0, [("/f/a/", "A")]),
        (2, 1, [("/f/a/", "A")]),
    ], f"page_id long, pos int, fund array<{link}>")
    out = lookups.lookup_array_elements(companies, ["page_id", "pos"], "fund", funds)
    got = {(r.page_id, r.pos): r.fundData for r in out.collect()}
    first = got[(1, 0)]
    assert len(first) == 8
    assert first[0].title == "Fund A" and first[0].size == "1200000000" and first[0].path == "/f/a/"
    assert first[0].preamble == "p\n\nq"
    assert first[1].asDict() == {**{k: None for k in first[1].asDict()}, "title": "Stub"}
    assert first[2].title == "Fund A"
    assert first[3] is None
    assert [e.title for e in first[4:]] == ["C", "E", "NoPath", "M"]
    assert all(e.path is None for e in first[4:])
    assert got[(1, 1)] is None
    assert got[(1, 2)] == []
    assert got[(2, 0)] == got[(2, 1)] and got[(2, 0)][0].title == "Fund A"


DETAIL = ('{"result":{"data":{"sanityCompanyPage":{"_id":"x","slug":{"current":"acme"},"website":null,'
          '"board":[{"title":"CEO","name":"Ann"},{"title":"Chair","person":{"title":"Bob"}}],'
          '"_rawBody":[{"children":[{"_type":"span","text":"Hi\\nthere"},{"_type":"link","text":"x"}]},'
          '{"children":null},{"children":[{"_type":"span","text":"<b>&\'"}]}]}}}}')


def test_lookup_details_nulls_for_missing_path_response_or_page(spark):
    responses = _responses(spark, [
        (1, URL("/c/acme/"), 200, T0, DETAIL),
        (2, URL("/c/null/"), 200, T0, '{"result":{"data":{"sanityCompanyPage":null}}}'),
        (3, URL("/c/fail/"), 503, T0, "busy"),
        (4, URL("/c/cut/"), 200, T0, '{"result":'),
    ])
    details = lookups.detail_pages(lookups.latest_ok_responses(responses))
    companies = spark.createDataFrame(
        [(1, "/c/acme/"), (2, "/c/null/"), (3, "/c/fail/"), (4, "/c/cut/"), (5, ""), (6, None), (7, "/c/none/"), (8, "/c/acme/")],
        "id int, path string",
    )
    out = {r.id: r.organisationDetails for r in lookups.lookup_details(companies, details).collect()}
    assert out[1].slug.current == "acme" and out[1].website is None
    assert out[1].detailedDescription == "Hi there <b>&'"
    assert [(m.title, m.name, m.person.title if m.person else None) for m in out[1].board] == [
        ("CEO", "Ann", None), ("Chair", None, "Bob")
    ]
    assert out[8] == out[1]
    for i in (2, 3, 4, 5, 6, 7):
        assert out[i] is None


def test_fund_records_flags_parse_and_payload(spark):
    responses = _responses(spark, [
        (1, "a", 200, T0, FUND_OK), (2, "b", 200, T0, FUND_NULL), (3, "c", 200, T0, "{not json"),
    ])
    got = {r.url: (r.parsed, r.record is not None) for r in lookups.fund_records(responses).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, False)}


