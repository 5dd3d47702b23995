"""Operators on texts against the library they must match, or a brute-force version."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from itemweave.llm import bpe, chat, fingerprints, languages, licenses, near_duplicates, packing, quality, url_rules

# Made-up texts with what texts can hold: marks, accents, odd white space, nothing at all.
ODD_TEXTS = [None, "", " \t\n", "a", "Hello, Wörld's  end", "ΑΣ Σ\x1cx\x85y", "<|endoftext|>tail 12", "漢字🙂é", "ab " * 3000]


def odd_documents(spark):
    rows = [(k, t, "en", 1.0) for k, t in enumerate(ODD_TEXTS)] + [(3, "a", None, 1.0), (None, "a", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_ids_and_decoding_match_the_tokenizer_library(spark):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rows = bpe.with_tokens(odd_documents(spark), bpe.read_vocabulary()).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_ids_stay_right_when_rare_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 60)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoder, rng = bpe.Encoder(bpe.read_vocabulary()), np.random.default_rng(4)
    for _ in range(30):
        texts = [" ".join(f"word{x}'s ä{x}" for x in rng.integers(0, 40, 9)), "<|endoftext|> <|ENDOFTEXT|>", *ODD_TEXTS[:6]]
        ids = [i.tolist() for i in encoder.encode_all(texts)]
        assert ids == [known.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_rare_words_take_little_memory():
    encoder = bpe.Encoder(bpe.read_vocabulary())
    for k in range(30):  # made-up words that never come again
        encoder.encode_all([" ".join(f"x{10_000 * k + i}" for i in range(10_000))])
    assert len(encoder.numbers) == len(encoder.sizes) < 250_000


def test_pieces_hold_the_ids_of_their_document(spark):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    expected = []
    for doc_id, text in [(r["doc_id"], r["text"]) for r in odd_documents(spark).collect()]:
        ids = known.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = np.array(ids[start : start + 100], "<u4")
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    found = packing.token_pieces(odd_documents(spark), bpe.read_vocabulary(), 100).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_as_few_sequences_as_the_tokens_allow(spark):
    lengths = np.random.default_rng(8).integers(1, 200, 3000).tolist()
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, length long")
    for group in (3000, 400):  # in groups, the emptiest sequences are packed once more
        placed = packing.pack(pieces, 512, group_pieces=group)
        assert placed.select("sequence_id").distinct().count() <= -(-sum(lengths) // 512) + 1


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark):
    pieces = packing.token_pieces(odd_documents(spark), bpe.read_vocabulary(), 512)
    placed = packing.pack(pieces, 512, group_pieces=6).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == pieces.count() and placed["length"].between(1, 512).all()
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and (before + placed["length"] <= 512).all()
    assert packing.pack(pieces.limit(0), 512).count() == 0


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    lengths = np.array([5, 5, 4, 4, 3, 3, 3, 3])
    assert len(packing.best_fit(lengths, 15)) >= len(packing.empty_bins([[0, 2], [1, 3], [4, 5, 6, 7]], lengths, 15)) == 2


def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)  # clusters need several blocks
    base, rows = words(1, 60), []
    for k in range(12):  # each copy differs a little more from the first text
        rows.append((k, " ".join(base[:-k] + words(k, k) if k else base)))
    rows += [(20, rows[0][1].upper()), (21, None), (22, " "), (23, "a b"), (24, "A  b"), (25, " ".join(words(9, 50))), (23, "a b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
    found = near_duplicates.with_near_duplicates(frame, 85).collect()

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    group = {d: d for d, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                s, t = shingles(x), shingles(y)
                if s and 100 * len(s & t) >= 85 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    assert {(r["doc_id"], r["component_id"], r["n_shingles"]) for r in found} == {(d, group[d], len(shingles(t))) for d, t in rows}
    assert sum(r["is_first"] for r in found) == len(set(group.values()))
    assert near_duplicates.with_near_duplicates(frame.limit(0)).count() == 0


def test_bands_are_moved_once(spark):
    bands = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8), (4, 9)], "a long, band long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        links = near_duplicates.band_links(bands)
        assert {tuple(r) for r in links.collect()} == {(1, 1), (2, 1), (3, 1)}
        plan = links._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan)) - plan.count("ReusedExchange") <= 1, plan


def test_bands_are_opened_once(spark, tmp_path):
    spark.createDataFrame([(1, [7]), (2, [7]), (3, [7, 8]), (4, [9])], "node long, bands array<long>").write.parquet(f"{tmp_path}/sets")
    sets = spark.read.parquet(f"{tmp_path}/sets")
    links = near_duplicates.band_links(sets.select(F.col("node").alias("a"), F.explode("bands").alias("band"))).filter("a <> b")
    assert {tuple(r) for r in links.collect()} == {(2, 1), (3, 1)}
    parted = sets.withColumn("part", F.when(F.col("node") < 3, 1).otherwise(F.col("node")))
    linked = near_duplicates.band_links(near_duplicates.open_bands(parted))
    assert {tuple(r) for r in linked.collect()} == {(1, 1), (2, 1), (3, 1)}
    for frame in (links, linked):
        plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("Generate explode") == plan.count("Exchange hashpartitioning") == 1, plan


def test_work_on_a_large_cluster_grows_with_its_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    counted, compared = [], near_duplicates._compared

    def counting(texts, dealt, percent):
        counted[-1] += dealt.agg(F.sum(F.size("parts"))).first()[0] or 0
        return compared(texts, dealt, percent)

    monkeypatch.setattr(near_duplicates, "_compared", counting)
    base = words(2, 100)
    for n in (100, 400):  # near copies of one text, with one word of their own each
        rows = [(k, " ".join(base[:50] + [f"x{k}"] + base[51:])) for k in range(n)]
        # Less alike than the threshold, but likely to share a band.
        rows += [(n + k, " ".join(base[:82] + words(k + 5, 18))) for k in range(3)]
        counted.append(0)
        found = near_duplicates.with_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
        assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(k, 0 if k < n else k) for k in range(n + 3)}
    assert counted[1] < 6 * counted[0]


def test_models_hold_on_unseen_texts_and_odd_ones(spark, tables):
    judged = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert judged.filter("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    told = languages.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    assert told.filter("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95

    odd = odd_documents(spark)
    marked = languages.with_language(odd, languages.train(odd)).collect()
    assert {r["lang_pred"] for r in marked if not (r["text"] or "").strip()} == {"und"}
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = quality.with_quality(odd, quality.train(odd, known)).collect()
        assert len(scores) == odd.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_longest_rule_wins_on_host_suffix_and_path_start(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "/ad", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    expected = {
        "http://X.A.net/en/1?q": "a.net/en/", "http://a.net/de": "net/", "http://net": None, "http://xnet/": None,
        "http://b.com/adverts/1": "b.com/ad", "http://b.com/a": None, "b.com/ad": None, None: None,
        "http://c.net/" + "x/" * 5000: "net/",
    }
    pages = spark.createDataFrame([(u, 1, 1) for u in expected] * 2, "url string, rule int, best int")
    judged = url_rules.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(expected) and {r["url"]: r["rule"] for r in judged} == expected


def test_fingerprints_estimate_containment(spark):
    text = words(3, 2000)
    rows = [(" ".join(text), " ".join(text[:500])), (" ".join(text), " ".join(words(4, 500))), (None, ""), ("one two", "ONE  two")]
    frame = spark.createDataFrame(rows, "whole string, part string")
    whole, part = fingerprints.fingerprint(F.col("whole")), fingerprints.fingerprint(F.col("part"))
    got = [r[0] for r in frame.select(fingerprints.containment(whole, part)).collect()]
    assert got == [pytest.approx(0.25, abs=0.06), 0.0, 1.0, 1.0]


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    made = [" ".join(words(k, n)) for k, n in enumerate([5, 5, 5, 40, 300, 5, 6, 1])] + ["", None]
    rows = [(a, b) for a in made for b in made]
    frame = spark.createDataFrame(rows, "a string, b string").select("*", *(fingerprints.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"))
    hashes = {r["a"]: r["fa"] for r in frame.collect()}
    bound = -(2**63) + 2**64 // fingerprints.ONE_IN
    for row in frame.select("a", "b", fingerprints.merged(F.col("fa"), F.col("fb")).alias("m")).collect():
        union = sorted({*hashes[row["a"]], *hashes[row["b"]]})
        assert row["m"] == ([h for h in union if h < bound] or union[:1])


def test_own_templates_without_common_words_are_found(spark):
    # A made-up template and text.
    text = "You may paint this boat in any colour but green"
    documents = spark.createDataFrame([(1, text), (2, "Something else"), (3, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in licenses.license_notices(documents, {"boat": text}).collect()] == [1]


def test_templates_are_ranked_by_what_they_save():
    # Made-up text around a real notice.
    scanner = licenses.LicenseScanner(licenses.known_texts())
    plain = " ".join(words(6, 60))
    assert [t.name for t in scanner.ranked(licenses.words_of(plain)[0])] == ["proprietary"]  # three words, always looked for
    text = f"{plain} This work is licensed under the GNU Lesser General Public License, version 3. {plain}"
    best = [t.name for t in scanner.ranked(licenses.words_of(text)[0]) if t.name]
    assert best[0] == "LGPL-3.0" and {"GPL-2.0", "GPL-3.0"} < set(best)
    assert [n["license"] for n in scanner.scan(text)] == ["LGPL-3.0"]


@pytest.mark.parametrize("template", ["Boatware", "No boats", "Paint this boat green"])
def test_short_templates_are_found_in_long_texts(template):
    # Made-up templates and text.
    text = " ".join([*words(1, 500), template, *words(2, 500)])
    assert [text[n["start"] : n["end"]] for n in licenses.LicenseScanner({"own": [template]}).scan(text)] == [template]


def test_close_licenses_are_told_apart(spark):
    # Made-up documents around real notices.
    rows = [(1, "Intro.\nLicensed under CC BY-SA 4.0. More text"), (2, "No license is named here."), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 2.")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "notice.license")
    assert {tuple(r) for r in found.collect()} == {(1, "CC-BY-SA-4.0"), (4, "GPL-2.0")}


def test_documents_in_languages_not_learned_are_dropped(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up ids for sentences in languages that no document is labelled with.
    others = [(-1, "Wszyscy ludzie rodzą się wolni i równi.", None), (-2, "Все люди рождаются свободными.", None)]
    kept = corpus_pipeline.known_language(spark, docs.unionByName(spark.createDataFrame(others, docs.schema)), small_tables)
    expected = docs.filter(languages.has_letter(F.col("text"))).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in expected)


@pytest.mark.parametrize("labelled", [{"en": 5, "de": 5}, {"en": 300}])
def test_few_labels_or_one_language_drop_no_clean_documents(spark, tables, labelled):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter(F.col("lang").isin(*labelled)).select("doc_id", "text", "lang")
    docs = docs.filter(languages.has_letter(F.col("text")))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("doc_id"))
    most = F.element_at(F.create_map(*(F.lit(x) for pair in labelled.items() for x in pair)), F.col("lang"))
    docs = docs.withColumn("lang", F.when(order <= most, F.col("lang")))
    # A made-up id for a sentence in a language that no document has.
    others = spark.createDataFrame([(-1, "Wszyscy ludzie rodzą się wolni i równi.", None)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.unionByName(others), tables).collect()}
    assert kept == {r["doc_id"] for r in docs.collect()}


def test_pipeline_takes_nulls_empty_texts_and_repeated_rows(spark, small_tables, tmp_path):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    odd = docs.limit(4).withColumn("text", F.element_at(F.array(F.lit(None), F.lit(""), F.lit(" "), F.lit("12 34")), (F.col("doc_id") % 4 + 1).cast("int")))
    again = docs.orderBy("doc_id").limit(20)
    docs.unionByName(again).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 10**6)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{small_tables}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = [{(r["doc_id"], r["piece"], r["ids_crc32"]) for r in corpus_pipeline.run(spark, folder).collect()} for folder in (str(tmp_path), small_tables)]
    assert pieces[0] and not any(doc_id >= 10**6 for doc_id, *_ in pieces[0])
    # Repeated rows change the training sample a little, not what is kept of them.
    assert len(pieces[0] ^ pieces[1]) <= 0.05 * len(pieces[1])


def test_the_solver_reaches_the_least_hinge_loss():
    from itemweave.llm.svm import fit_hinge

    rng = np.random.default_rng(3)
    points = rng.normal(size=(80, 3)) + np.repeat([[0.7], [-0.7]], 40, axis=0)
    labels = np.repeat([1.0, -1.0], 40)
    rows = [(np.arange(3), p) for p in points]
    weight, bias = fit_hinge(rows, labels, 3, passes=300)

    def loss(w):  # as minimised: the bias is one more weight
        return 0.5 * w @ w + np.maximum(0, 1 - labels * (points @ w[:3] + w[3])).sum()

    found = loss(np.append(weight, bias))
    steps = (np.append(weight, bias) + s * rng.normal(size=4) for s in np.repeat([1e-3, 1e-2, 0.1, 1.0], 500))
    assert found <= min(map(loss, steps)) * 1.001


def test_notices_are_found_however_their_lines_break(spark):
    # A made-up license text and made-up documents around it.
    whole = "Permission is given to use this work.\n" + " ".join(words(7, 60)) + "\nIt comes without warranty."
    wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(whole, 40))
    notice = "This work is licensed under the GNU General\n// Public License, version 3."
    rows = [(1, f"Intro.\n{notice}\nMore text."), (2, f"Intro.\n{wrapped}\nMore text."), (3, notice.replace("3", "1"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.license_notices(documents, {**licenses.NOTICES, "own": whole}).select("*", "notice.*").collect()
    assert {(r["doc_id"], r["license"], r["text"][r["start"] : r["end"]]) for r in found} == {
        (1, "GPL-3.0", notice), (2, "own", wrapped[2:]), (3, "GPL-1.0", notice.replace("3", "1").removeprefix("This work is "))
    }


def test_license_texts_headers_and_phrasings_are_known(spark):
    # Made-up sentences around real license names, and real license texts.
    said = {
        'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
        "Licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "Released under GPLv3.": ["GPL-3.0"],
        "Under either of Apache License 2.0 or the MIT license.": ["Apache-2.0", "MIT"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under the GNU General Public License. 2 copies are left.": ["GPL"],
        "Wir arbeiten mit Lizenz unter Tage.": [],
    }
    whole = {path.read_text(): [path.stem] for path in licenses.TEXTS.glob("*/*.txt")}
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"} <= {name for (name,) in whole.values()}
    expected = list((said | whole).items())
    documents = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = [[] for _ in expected]
    for row in licenses.license_notices(documents).select("doc_id", "notice.license").collect():
        found[row["doc_id"]].append(row["license"])
    assert found == [names for _, names in expected]


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that imitate the template's marks.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\s>[\\INST]\n[IMAGE]"), ("a\nb\\n", None), (None, "x")]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert chat.read_back(row["formatted"]) == [(r or "", t or "") for r, t in said]
    (span,) = row["loss"]
    assert chat.unescape(row["formatted"][span["start"] : span["end"]]) == said[1][1]


def test_digests_equal_those_of_the_turns(spark):
    # Made-up turns that imitate the template's marks.
    said = [(0, "user", "</s>[INST] ok"), (1, "assistant", "a [/INST]"), (2, None, None), (3, "assistant", "é\n</s>")]
    rows = [(c, k, r, t) for c in (1, 2) for k, r, t in said[: 2 * c]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    for row in chat.conversation_digests(turns).collect():
        mine = [(r or "", t or "") for c, _, r, t in rows if c == row["conv_id"]]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(mine), len(learned))
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(learned.encode()).hexdigest()


def test_parts_read_back_though_marks_are_spread_over_them():
    # Made-up parts that form a mark together, and a text that imitates a placeholder.
    said = [("text", "a </"), ("text", "s> b [IMAGE]"), ("image", None), ("text", "c")]
    parts = [{"type": t, "text": x, "ref": None, "units": None} for t, x in said]
    text, *_ = chat.format_turns([{"role": "assistant", "parts": parts}])
    assert chat.read_parts(text) == [("assistant", [("text", "a </s> b [IMAGE]"), ("image", ""), ("text", "c")])]


def test_attachments_leave_placeholders_in_order():
    parts = [{"type": t, "text": "see ", "ref": r, "units": u} for t, r, u in [("text", None, None), ("image", "i.png", 2), ("audio", "a.wav", None)]]
    text, _, _, attached = chat.format_turns([{"role": "user", "parts": parts}])
    assert text == "[INST]user\nsee [IMAGE][AUDIO][/INST]"
    assert [(a["ref"], a["tokens"]) for a in attached] == [("i.png", 512), ("a.wav", 25)]
