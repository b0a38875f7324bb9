"""Each text operator against a plain version, an exact round trip or held-out rows, on small tables with odd rows."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logtally.llm import byte_pairs, fingerprints, languages, main_text, packing, quality_rules, quality_votes, repeats, simhash, token_files
from logtally.llm.queries import SPLIT, tokenizer_file

SCHEMA = "doc_id long, text string, row string, score double"
WORDS = "river stone cloud lamp green seven window carpet engine silver paper garden north winter music".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Made-up rows: nulls, empty, blank and long texts, repeated ones, odd white space, and columns named like results.
TEXTS = [None, "", " \n\t ", "one", prose(1, 80), prose(1, 80), prose(2, 3000), "x" * 300 + " end", "a  b \n\n c é 日本 <|endoftext|>  ", prose(3, 60) + "\n" + prose(2, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, "r", 0.5) for k, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rules_count_as_a_plain_loop_does(docs, none):
    for r in quality_rules.rule_ledger(docs).collect():
        words = (r.row.text or "").split()
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(words) < 500 else None
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert covered is None or r.n_repeat_words == len(covered)
    ledger = quality_rules.rule_ledger(docs)
    report = {r.rule: r.failed for r in quality_rules.ablation(ledger, quality_rules.POLICIES["base"]).collect()}
    assert report["few_words"] == sum(len((t or "").split()) < 50 for t in TEXTS)
    assert quality_rules.rule_ledger(none).count() == 0


def test_equal_texts_have_equal_fingerprints(docs, none):
    lexicon = fingerprints.band_lexicon(docs, most=1.0)
    found = [r[0] for r in docs.select(fingerprints.fingerprint(F.col("text"), lexicon)).collect()]
    assert found[4] == found[5] != found[7] and found[0] == found[1] == found[2]
    alike = docs.limit(1).select(fingerprints.likeness(F.lit(found[4]), F.lit(found[5])), fingerprints.likeness(F.lit(found[4]), F.lit(found[0]))).first()
    assert tuple(alike) == (1.0, 0.0)
    assert not any(fingerprints.band_lexicon(none))


def test_unlike_texts_that_share_a_lexicon_word_differ(spark):
    texts = ["shared " + " ".join(f"{side}{k}" for k in range(30)) for side in "ab"]
    lexicon = [["shared"] for _ in range(fingerprints.SLOTS)]
    table = spark.createDataFrame([(*texts, texts[0] + " more")], "a string, b string, c string")
    prints = table.select(*[fingerprints.fingerprint(F.col(name), lexicon).alias(name) for name in "abc"])
    unlike, near = prints.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert unlike < 0.1 and near > 0.9


def test_main_text_leaves_furniture_out(spark):
    page = "<body><nav><a>Home page</a></nav><div class='ad'>Buy this very long advert now and here</div>{}<footer>made by us</footer></body>"
    pages = [page.format(f"<article><h1>T {k}</h1><p>Some &amp; <b>bold</b> text<p>End.</article>") for k in range(5)]
    pages += [page.format("<div id=content><p>No article but enough text to stand out from the page</p></div><aside>see also</aside>"), None, "", "<p", "plain"]
    frame = spark.createDataFrame([(k, html, "t") for k, html in enumerate(pages)], "page_id long, html string, text string")
    found = [r.text for r in main_text.extract_main_text(frame).orderBy("row.page_id").collect()]
    assert found == [f"T {k} Some & bold text End." for k in range(5)] + ["No article but enough text to stand out from the page", "", "", "", "plain"]


def test_furniture_inside_an_article_does_not_cut_it():
    page = "<body><nav><a>Home page</a></nav><div class='ad'>Buy this very long advert now and here</div><article><h1>Some title</h1>{}<p>Lead and body of the text.</p>{}<p>The end.</p></article><footer>made by us</footer></body>"
    advert = f"<div class='ad'><p>{'buy now ' * 15}</p></div>"
    learned = main_text.learn_weights([page.format("", "")] * 50)
    whole = "Some title Lead and body of the text. The end."
    for weights in (learned, {}):
        for inside in (("", ""), (advert, ""), ("", advert), (advert, f"<form>{'your address ' * 20}</form>")):
            assert main_text.main_text(page.format(*inside), weights) == whole
    apart = f"<body><div>Name of the site</div><nav>{'link ' * 9}</nav><div id='content'><p>{whole}</p></div></body>"
    assert main_text.main_text(apart, {}) == whole


def test_icons_and_labelled_furniture_leave_the_article_whole():
    icon, advert = "<svg class='i'/>", f"<div class='ad'>{'buy now ' * 30}</div>"
    remarks = f"<section class='comments'>{'nice text ' * 40}</section>"
    page = "<body><nav><a>{}Home page</a></nav><article><header><h1>Some title</h1></header><p>{}Lead and body of the text.</p>{}<p>The end.</p>{}</article><svg><text>logo</text></svg><footer>made by us</footer></body>"
    for weights in ({}, main_text.learn_weights([page.format("", "", advert, remarks)] * 50)):
        for parts in ((icon, "", "", ""), ("", icon, "", ""), (icon, icon, advert, remarks)):
            assert main_text.main_text(page.format(*parts), weights) == ("" if not weights else "Some title ") + "Lead and body of the text. The end."


def test_votes_tell_held_out_junk(spark, docs, none):
    rows = [(k, prose(k, 80) if k % 2 else prose(k, 80).replace(" ", "*** "), k % 2) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    voters = quality_votes.fit_voters(table.select("doc_id", "text"), table.where("doc_id < 60").select("doc_id", "label"))
    assert all((r.score >= 0.7) == (r.row.label == 1) for r in quality_votes.score_quality(table.where("doc_id >= 60"), voters).collect())
    assert all(0 <= r.score <= 1 for r in quality_votes.score_quality(docs, voters).select("score").collect())
    assert quality_votes.fit_voters(none, none.withColumn("label", F.lit(1))).score(["a"]).tolist() == [0.5]


def test_languages_of_held_out_texts(spark, docs, none):
    known = {"aa": "kala mano tipu sela", "bb": "strö grüf knöcht pfülz", "cc": "quoi leau donné ître"}
    rows = [(k, " ".join(random.Random(k).choices(known[lang].split(), k=20)), lang) for k, lang in enumerate(list(known) * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    book = languages.fit_codebook(table.where("doc_id < 45"))
    assert all(r.lang_pred == r.row.lang for r in languages.identify_language(table.where("doc_id >= 45"), book).collect())
    assert [r.lang_pred for r in languages.identify_language(docs, book).orderBy("row.doc_id").collect()][:3] == ["und"] * 3
    assert languages.fit_codebook(none.withColumn("lang", F.lit("aa"))).predict(["a"])[0] == ["und"]


def test_every_language_is_learned(spark):
    def text(lang: int, seed: int) -> str:
        """Made-up text in a made-up language of twelve letters."""
        letters, draw = random.Random(lang).sample("abcdefghijklmnopqrstuvwxyz", 12), random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(150))

    rows = [(9 * lang + k, text(lang, 9 * lang + k), f"l{lang}") for lang in range(230) for k in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    book = languages.fit_codebook(table.where("doc_id % 9 < 4"), training=700)
    assert len(book.languages) == 230
    found = languages.identify_language(table.where("doc_id % 9 = 4"), book).collect()
    assert sum(r.lang_pred == r.row.lang for r in found) >= 0.95 * len(found)


def test_documents_stay_if_no_language_is_given(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [k for k, text in enumerate(TEXTS) if any(map(str.isalpha, text or ""))]


def test_simhash_groups_match_all_pairs(spark, docs, none):
    texts = TEXTS + [prose(9, 400) + f" {k}" for k in range(12)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.simhash(t) & (1 << 64) - 1 for t in texts]
    one = xxhash.xxh64_intdigest(b"one", 42)
    assert prints[:4] == [0, 0, 0, one]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()} == dict(enumerate(group))
    assert simhash.near_duplicates(none).count() == 0


def test_a_full_tile_is_shared_by_several_tasks(spark, monkeypatch):
    # Made-up fingerprints with one bit set in each part, so that all lie in one tile, and some just outside it.
    prints = sorted({sum(1 << 16 * part + draw.randrange(16) for part in range(4)) for draw in [random.Random(1)] for _ in range(600)})
    prints += [p | 1 << 7 for p in prints[:50] if not p >> 7 & 1]
    table = spark.createDataFrame([(p if p < 1 << 63 else p - (1 << 64),) for p in prints], "fingerprint long")
    whole = simhash.connected_components(simhash.near_links(table)).collect()
    monkeypatch.setattr(simhash, "VISITORS", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = simhash.near_links(table)
        assert links.select(F.spark_partition_id()).distinct().count() > 2
        assert sorted(simhash.connected_components(links).collect()) == sorted(whole) and len(whole) > 300
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_row_of_each_group_of_near_copies_stays(spark, tmp_path):
    a, b, c, d = (prose(k, 90) for k in range(20, 24))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (3, d), (3, b + " " + c)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (None, b), (None, c), (3, d), (3, b + " " + c)]))


def test_packed_pieces_hold_every_token_once(docs, none):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path).orderBy("sequence_id", "offset").collect()
    for k, text in enumerate(TEXTS):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == k)
        assert np.frombuffer(b"".join(bytes(ids) for _, ids in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    sizes: dict[int, int] = {}
    for p in pieces:
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(none, path).count() == 0


def test_byte_pairs_match_the_library_and_decode(docs, none):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.encode(docs, path, SPLIT).withColumn("text", byte_pairs.decoded(F.col("ids"), path)).collect()
    assert {r.doc_id: r.ids for r in found} == {k: library.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.text).decode() for r in found} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert byte_pairs.encode(none, path, SPLIT).count() == 0


def test_long_runs_without_spaces_are_merged_alike(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    runs = ["a" * 3001, "漢字é" * 200, " " * 500 + "x", "<12><3>" * 50, "".join(random.Random(5).choices("abcdefgh", k=4000))]
    found = byte_pairs.encode(spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string"), path, SPLIT).collect()
    assert {r.doc_id: r.ids for r in found} == {k: library.encode_ordinary(text) for k, text in enumerate(runs)}


def test_ranks_that_are_not_in_the_order_of_merges_are_refused():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4}
    with pytest.raises(ValueError, match="higher rank"):
        byte_pairs.merges(ranks)
    assert byte_pairs.merges(ranks | {b"abc": 5}) == ["", "", "", "", "<0><1>", "<4><2>"]


def without_later_strings(texts: dict[int, str | None]) -> dict[int, bytes]:
    """What is left of each text if every byte goes that a 100-byte string seen before covers."""
    seen, kept = set(), {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        kept[k] = bytes(c for i, c in enumerate(data) if i not in gone)
    return kept


def test_repeats_go_and_first_places_stay(docs, none):
    assert {r.row.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == without_later_strings(dict(enumerate(TEXTS)))
    assert repeats.without_repeats(none).count() == 0


def test_repeats_that_start_or_end_anywhere(spark):
    draw, source = random.Random(5), prose(9, 400)
    texts = {}
    for k in range(60):
        cuts = [(at, at + draw.randrange(60, 260)) for at in draw.choices(range(len(source)), k=4)]
        texts[k] = draw.choice(["", " ", "ä"]).join(source[a:b] for a, b in cuts)
    rows = spark.createDataFrame([(k, text) for k, text in texts.items()], "doc_id long, text string").repartition(5)
    assert {r.row.doc_id: bytes(r.kept) for r in repeats.without_repeats(rows).collect()} == without_later_strings(texts)


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    end, files = 9, {"a.bin": [1, 2, 9, 9, 3, 4, 5, 6, 7, 9], "b.bin": [1] * 20, "c.bin": [], "d.bin": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = token_files.scan_token_files(spark, str(tmp_path), end, block=6).orderBy("file", "document").collect()
    assert [tuple(r) for r in found] == [("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 5, True), ("b.bin", 0, 0, 20, False), ("d.bin", 0, 0, 0, True)]
