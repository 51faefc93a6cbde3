import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spark_enrich.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
)


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_secrets_are_found_where_plain_patterns_find_them():
    # All credentials here are invented for the test.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    token = f"ghp_{body}{secret_scan.base62_crc32(body)}"
    text = f"İ Password = 'abc12' toKen: xyz123456 token=secret=abcdefgh AKIA{'Z9' * 8} {'0a' * 12} {token} ghp_{body}AAAAAA toKen=abcdefghi"
    found = secret_scan.find_secrets(text)
    assert [text[a:b] for a, b, _ in found] == [
        "toKen: xyz123456", "token=secret=abcdefgh", "AKIA" + "Z9" * 8, "0a" * 12, token]
    assert [k for *_, k in found] == ["assign", "assign", "access", "hex", "github"]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_secret_columns_on_odd_rows(odd_docs, no_docs):
    spans = odd_docs.select(secret_scan.secret_spans(F.col("text")).alias("s")).select("s.*")
    assert spans.count() == odd_docs.count()
    assert {r["base_sha256"] for r in spans.collect()} == {hashlib.sha256(b"").hexdigest()}
    assert no_docs.select(secret_scan.secret_spans(F.col("text"))).count() == 0


def test_quality_measures_match_a_plain_count(odd_docs):
    judged = quality_rules.judge(odd_docs, keep_text=True)
    for text, measured, base_failed in rows_of(judged, "doc.text", "measures", "base_failed"):
        w, places = words(text), defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        covered = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert tuple(measured) == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")),
                                   len(lines) - len(set(lines)), len(covered))
        assert base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_a_bad_host_loses_its_documents_and_a_small_one_is_not_judged_by_two(spark, no_docs):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(good if i % 9 else "short", f"h{i % 20}") for i in range(4000)]
    rows += [("short" if i % 10 else good, "bad") for i in range(200)] + [("short", "new"), ("short", "new"), (good, "new")]
    docs = spark.createDataFrame(rows, "text string, source string")
    kept = Counter(r[0] for r in rows_of(quality_rules.keep_good_documents(docs), "source"))
    assert kept["bad"] == 0 and kept["new"] == 1 and kept["h1"] == 178
    assert quality_rules.keep_good_documents(no_docs).columns == no_docs.columns
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_good_documents_stay_where_most_documents_fail(spark):
    good = " ".join(f"w{i}" for i in range(40))

    def kept(hosts):
        rows = [(good if i >= failed else "short", host) for host, (n, failed) in hosts.items() for i in range(n)]
        docs = spark.createDataFrame(rows, "text string, source string")
        return Counter(r[0] for r in rows_of(quality_rules.keep_good_documents(docs), "source"))

    assert kept({"only": (100, 70)}) == {"only": 30}
    assert kept({f"h{i}": (50, 35) for i in range(8)}) == {f"h{i}": 15 for i in range(8)}
    assert kept({"worst": (900, 880), "fair": (300, 90), "small": (1, 0)}) == {"fair": 210, "small": 1}


def test_repeated_line_windows_go_and_their_first_occurrence_stays(spark, odd_docs, no_docs):
    texts = {1: "a\nb\n\nc\nd\ne", 2: "x\nb\nc\nd\ny", 3: "b\nc", 4: "k\nl\nm\nk\nl\nm\nz", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    result = dict(rows_of(line_dedup.remove_repeated_lines(docs), "doc.doc_id", "new_text"))
    assert result == {1: texts[1], 2: "x\ny", 3: "b\nc", 4: "k\nl\nm\nz", 5: None}
    cleaned = line_dedup.remove_repeated_lines(odd_docs)
    assert cleaned.count() == odd_docs.count()
    lost = {r[0]: r[1] for r in rows_of(cleaned, "doc.doc_id", "n_removed_lines") if r[1]}
    assert lost == {10: 4, 11: 4}  # row 9, which holds the passage first, occurs twice and keeps it
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def slow_fingerprint(text):
    w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_match_a_bit_by_bit_vote(odd_docs):
    for (text,) in rows_of(odd_docs.where(F.coalesce(F.length("text"), F.lit(0)) < 5000), "text"):
        assert simhash.fingerprint_of(text, 4) == slow_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [4096, 8])
def test_links_connect_what_a_full_comparison_connects(spark, tile_rows):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = np.array([np.bitwise_xor.reduce([np.uint64(1) << np.uint64(b) for b in rng.choice(64, rng.integers(1, 7), False)]) for _ in range(600)])
    values = np.unique(np.concatenate([base, rng.choice(base, 600) ^ flips]))
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long"), tile_rows=tile_rows)

    def groups(pairs):
        parent = {int(v): int(v) for v in values.view(np.int64)}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {x: root(x) for x in parent}

    near = [(int(a), int(b)) for i, a in enumerate(values.view(np.int64))
            for b in values.view(np.int64)[i + 1 :][np.bitwise_count(values[i] ^ values[i + 1 :]) <= 4]]
    assert groups(rows_of(links, "u", "v")) == groups(near)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(odd_docs)
    assert groups.count() == odd_docs.count()
    kept = [r[0] for r in rows_of(simhash.keep_one_per_group(odd_docs), "doc_id")]
    assert {0, 3, 9} <= set(kept) and not {1, 2, 13} & set(kept)  # empty texts form one group; 13 is 11 in capitals
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_words_of_repeated_phrases_are_removed_exactly(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = {i: words(t) for i, t in rows_of(docs, "doc_id", "text") if i is not None}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    cut = substring_dedup.remove_repeated_passages(odd_docs)
    assert cut.count() == odd_docs.count()
    for i, n_words, kept, removed in rows_of(cut.where("id is not null"), "id", "n_words", "kept_text", "removed"):
        gone = {k + j for k in range(len(texts[i]) - 12) if first[tuple(texts[i][k : k + 13])] < i for j in range(13)}
        assert n_words == len(texts[i])
        assert kept == " ".join(w for k, w in enumerate(texts[i]) if k not in gone)
        assert {k for a, b in removed for k in range(a, b)} == gone
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    texts = dict(rows_of(docs, "doc_id", "text"))
    pieces = packing.pack(docs, path).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iat[0]
        assert list(own["start"]) == [0, *own["length"].cumsum()][:-1]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == list(own["ids_crc32"])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()][:-1]
        assert sequence["length"].sum() <= 4096
    assert set(pieces["doc_id"]) == set(texts)
    assert packing.pack(no_docs, path).count() == 0


@pytest.mark.parametrize("word", ["ΟΔΟΣ", "éa", "ÉCOLE,", "don't.", "...", "x²", "<|endoftext|>,", "Straße;", "你好。", "K"])
def test_word_ids_are_the_tokenizers(word):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    ids = packing.WordIds(definition)
    assert ids.of_text(word).tolist() == ids.tokenizer.encode(word, add_special_tokens=False).ids


def test_exact_and_edited_benchmark_items_are_found_and_others_are_not(spark, odd_docs, no_docs):
    item = "which of the seven harbours north of the river was rebuilt after the flood of the third winter and by whom"
    edited = item.replace("seven", "eight").replace("rebuilt", "later rebuilt").replace("and by whom", "or by whom")
    other = "the keeper of the lamp north of the old mill said that the road was closed by the end of the week"
    rows = [(1, f"{other}. {item.upper()}? {other}"), (2, f"{other} {edited}"), (3, other), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "too short")], "item_id long, text string")
    found = rows_of(docs.select("doc_id", F.explode(decontamination.benchmark_matches(docs, benchmark)).alias("m")), "doc_id", "m.item_id", "m.score")
    assert sorted(r[:2] for r in found) == [(1, 7), (2, 7)]
    assert dict((r[0], r[2]) for r in found)[1] == 1.0
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert decontamination.drop_contaminated(no_docs, benchmark).count() == 0


def test_items_with_words_replaced_all_over_are_found(spark):
    short, long = [f"s{i}" for i in range(9)], [f"l{i}" for i in range(40)]
    around = " ".join(f"a{i}" for i in range(30))
    edited = [short[:4] + ["new"] + short[5:], [w if i % 5 < 4 else "new" for i, w in enumerate(long)]]
    docs = spark.createDataFrame([(i, f"{around} {' '.join(w)} {around}") for i, w in enumerate(edited)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(short)), (1, " ".join(long))], "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.benchmark_matches(docs, benchmark)).alias("m"))
    assert {r[:2]: r[2] for r in rows_of(found, "doc_id", "m.item_id", "m.score")} == {
        (0, 0): pytest.approx(15 / 18), (1, 1): pytest.approx((2 * 32 - 7) / 80)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0


def test_all_texts_that_share_an_item_id_are_searched(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(12)) for c in "pq")
    docs = spark.createDataFrame([(1, f"x y z {first}"), (2, second), (3, f"{second} a b {first}"), (4, "x y z")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, first), (5, second), (5, second)], "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.benchmark_matches(docs, benchmark)).alias("m"))
    assert sorted(rows_of(found, "doc_id", "m.item_id", "m.score", "m.near_word")) == [(1, 5, 1.0, 0), (2, 5, 1.0, 0), (3, 5, 1.0, 0)]


def test_alignment_scores_match_the_textbook_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 14)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.alignment_score(a, b) == table.max()


def test_quality_scores_separate_held_out_documents(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        pool = 300 if good else 6
        rows.append((i, " ".join(f"{'w' if good else 'W'}{k}" for k in rng.integers(0, pool, 80)), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = dict(rows_of(quality_classifier.quality_scores(docs.drop("quality"), docs, F.col("id") % 5 != 0), "id", "score"))
    held = [(scores[i], label) for i, _, label in rows if i % 5 == 0]
    assert all((score >= 0.3) == label for score, label in held)
    everything = quality_classifier.quality_scores(odd_docs, docs, F.col("id") >= 0)
    assert everything.where("score between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.quality_scores(odd_docs, docs.limit(0), F.lit(True)).where("score = 0.5").count() == odd_docs.count()
    assert quality_classifier.quality_scores(no_docs, docs, F.lit(True)).count() == 0


def test_isotonic_values_never_fall():
    level = quality_classifier.isotonic(np.arange(5), np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1, 1, 1, 2, 1.0]))
    assert level == pytest.approx([0.1, 0.3, 0.3, 0.3, 0.9])


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language_model.Gru(3, 4, 2, 4, 1)
    documents = [rng.integers(0, 14, n) for n in (3, 7, 2, 9, 4)]
    previous, following, used, _ = language_model.in_lanes(documents, 2, model.start)
    weights, state = model.flat.astype(np.float64), np.zeros((2, 4))

    def loss(flat):
        at = 0
        for name, shape in model.shapes.items():
            model.w[name] = flat[at : at + np.prod(shape)].reshape(shape)
            at += np.prod(shape)
        logs, *_ = model.predict(model.forward(previous, state)[0][used], following[used])
        return -logs.mean()

    loss(weights)
    gradient, _ = model.gradient(previous, following, used, state)
    for i in range(0, len(weights), 5):
        step = np.eye(1, len(weights), i)[0] * 1e-5
        assert gradient[i] == pytest.approx((loss(weights + step) - loss(weights - step)) / 2e-5, abs=1e-7)


def test_lanes_beside_a_very_long_document_stay_small():
    previous, _, used, owner = language_model.in_lanes([np.zeros(n, int) for n in [100_000] + [50] * 1000], 256, 9)
    assert previous.size <= 2 * used.sum() + 100_000
    assert np.bincount(owner[used]).tolist() == [100_000] + [50] * 1000


def test_tokens_of_many_texts_are_those_of_each(spark):
    odd = ["", None, "  ", " A b\n\tC ", "É ß İ x\x0b\x0cy", "\x1c a \x85b", "one"]
    texts = [text for i in range(400) for text in [*odd, f"ä{i} Word{i % 7} " * (i % 5)]]
    wanted = [language_model.tokens_of(text) for text in texts]
    got = []
    for tokens, bounds in language_model.split_tokens(pa.array(texts)):
        words = [t.encode() for t in tokens.to_pylist()]
        got += [words[first:last] for first, last in zip(bounds, bounds[1:])]
    assert len(texts) > 3 * language_model.TEXTS_AT_ONCE and got == wanted
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    for flush_at in (50, 500_000):
        counts = rows_of(language_model.count_tokens(docs, flush_at=flush_at), "token", "n")
        assert {t.encode(): n for t, n in counts} == Counter(t for tokens in wanted for t in tokens)


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.4, 50) if i < 500) for _ in range(200)]
    counts = language_model.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    vocabulary = language_model.Vocabulary(counts.orderBy(F.desc("n"), "token").limit(60).toPandas(), 4, 8, 5)
    vocabulary.weigh_endings(counts)
    rest = np.ones(5)
    for token, n in rows_of(counts, "token", "n"):
        if not 0 < vocabulary.numbers.get(token.encode(), 0) <= 32:
            rest[vocabulary.by_ending(token.encode()) - 32] += n + 1
    assert vocabulary.ending_mass == pytest.approx(rest)
    model = language_model.Gru(4, 8, 5, 4, 0)
    logs, *_ = model.predict(np.tile(rng.uniform(-1, 1, 4), (37, 1)), np.arange(37))
    assert np.exp(logs).sum() == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    # Two invented languages with their own words; a text keeps to one of them.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'ab'[i % 2]}{int(w)}" for w in rng.integers(0, 40, 60)) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = language_model.log_likelihoods(docs, F.col("id") % 7 != 2, word_classes=8, class_words=8).where("id % 7 = 2")
    better, gain = held.agg(F.avg((F.col("score") > F.col("base_score")).cast("int")), F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()
    assert better == 1 and gain > 0.2


def test_likelihoods_count_all_training_tokens_and_learn_order(spark, odd_docs, no_docs):
    rows = [(i, "tick Tock " * (20 + i % 7)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = language_model.log_likelihoods(docs, F.col("id") % 7 != 2, word_classes=2, class_words=2, warm_up_documents=200).toPandas()
    counts = Counter(t for i, text in rows if i % 7 != 2 for t in language_model.tokens_of(text))
    total = sum(counts.values())
    for r in result.itertuples():
        tokens = language_model.tokens_of(rows[r.id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), len(tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    assert result["score"].sum() > 0.5 * result["base_score"].sum()
    assert language_model.log_likelihoods(odd_docs, F.col("id") > 20, frequent_tokens=50).where("score <= 0").count() == odd_docs.count()
    assert language_model.log_likelihoods(no_docs, F.lit(True)).count() == 0


def test_licence_notices_are_named_and_other_text_is_not(spark, odd_docs):
    texts = {
        1: "Some text about rivers.\nLicensed under the Apache License, Version 2.0.\nMore text.",
        2: "This file is licensed under the GNU General Public License, version 3.",
        3: "The fishing licence of the village was lost in the flood, and nobody asked for permission again.",
        4: None,
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    }
    docs = odd_docs.select("doc_id", "text").where("doc_id > 13").unionByName(
        spark.createDataFrame([(-i, t) for i, t in texts.items()], "doc_id long, text string"))
    found = dict(rows_of(license_scan.find_licenses(docs), "id", "families"))
    assert len(found) == docs.count()
    assert {i: f for i, f in found.items() if f} == {-1: ["apache"], -2: ["gpl"], -5: ["mit"]}


def test_notices_are_found_among_other_text_on_their_line(spark, odd_docs):
    # The names and the prose around the notices are made up for the test.
    prose = "the boats came back to the harbour in the evening and everyone went home to eat " * 4
    texts = {
        1: (license_scan.NOTICES["mit"][0], ["mit"]),
        2: ("Copyright (c) 2020 Jane Doe. Licensed under the MIT License.", ["mit"]),
        3: ("# SPDX-License-Identifier: Apache-2.0", ["apache"]),
        4: (f"{prose} Licensed under the Apache License, Version 2.0. {prose}", ["apache"]),
        5: ("SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl"]),
        6: ("SPDX-License-Identifier: BSD-3-Clause", ["bsd"]),
        7: (f"{prose} The inn was licensed under the old act, with the permission of the mayor. {prose}", []),
    }
    docs = odd_docs.select("doc_id", "text").where("doc_id > 13").unionByName(
        spark.createDataFrame([(-i, t) for i, (t, _) in texts.items()], "doc_id long, text string"))
    found = dict(rows_of(license_scan.find_licenses(docs), "id", "families"))
    assert {-i: found[-i] for i in texts} == {-i: families for i, (_, families) in texts.items()}


def test_licences_are_learnt_from_all_text_that_could_hold_them_and_from_no_other(spark):
    # Invented texts; the last ones hold no word of a notice.
    texts = ["Licensed under the Apache License, Version 2.0.", *(f"The licence of inn {n} was lost in the flood, with permission {n % 7}." for n in range(40))]
    plain = [f"The miller of village {n} sold flour and bread, and the river {n % 11} was high." for n in range(4000)]

    def notices(lines):
        docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
        return {r.id: [(n.family, round(n.confidence, 9)) for n in r.notices] for r in license_scan.find_licenses(docs).collect() if r.notices}

    found = notices(texts)
    assert {i: [family for family, _ in named] for i, named in found.items()} == {0: ["apache"]}
    assert notices(texts + plain) == found


def test_no_documents_hold_no_licences(no_docs):
    assert license_scan.find_licenses(no_docs).count() == 0


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    ids = [2**60 + 1, 2**60 + 2, 2**60 + 3, None]
    docs = spark.createDataFrame([(i, passage) for i in ids], "doc_id long, text string").coalesce(1)
    cut = rows_of(substring_dedup.remove_repeated_passages(docs), "id", "kept_text")
    assert sorted(cut, key=str) == sorted([(ids[0], passage), (ids[1], ""), (ids[2], ""), (None, passage)], key=str)
    packed = packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    assert {r[0] for r in rows_of(packed, "doc_id")} == set(ids)
    scored = language_model.log_likelihoods(docs, F.lit(True))
    assert sorted(map(str, (r[0] for r in rows_of(scored, "id")))) == sorted(map(str, ids))


def test_every_notice_is_found_beside_notices_of_unknown_licences(spark):
    notices = [(family, text) for family, texts in license_scan.NOTICES.items() for text in texts]
    shared = {text for family, text in notices if any(text == t and family != f for f, t in notices)}
    prose = [" ".join(f"{a}{b}" for b in "rstuvw" for a in ("mo", "la", "ki")) + f" {i}" for i in range(600)]
    # Invented lines in the style of a licence that has no notice here.
    unknown = ["Licensed under the Harbour Public Licence, version 2 or later, with all permissions of that licence."] * 8
    texts = [text for _, text in notices] + prose + unknown
    found = dict(rows_of(license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "id", "families"))
    assert all(family in found[i] for i, (family, text) in enumerate(notices) if text not in shared)
    assert not any(found[i] for i in range(len(notices), len(texts)))


def test_a_line_repeated_at_once_keeps_its_first_window(spark):
    docs = spark.createDataFrame([(1, "a line\n" * 5), (2, "x\n" + "a line\n" * 4 + "y"), (3, "p\nq\np\nq\np\nq")], "doc_id long, text string")
    found = {r["doc"]["doc_id"]: r["new_text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: "a line\na line\na line\n", 2: "x\ny", 3: "p\nq\np"}
