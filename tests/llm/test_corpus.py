"""Corpus operators against plain versions of themselves, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from patfold.llm import decontaminate, html, language, lines, mixing, passages, quality, simhash, tokens, unwanted, urls
from patfold.llm.components import connected_components
from patfold.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
LONG_LINE = "This line is shared by many documents of the corpus."
SPACE = " \t\n\x0b\x0c\r"


def _texts():
    """Made-up texts: nulls, empty, repeated, near copies, odd characters, one very long."""
    rng = random.Random(7)
    words = ["the", "of", "Ähre", "日本", "x1", "and", "to", "naïve", "###", "it's", "12", "END"] + ["".join(rng.choices("abcdeo", k=6)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\n", "."]) for _ in range(n))
    texts = [None, "", " ", "\n\n", "\n", "!?", "one", "a b", prose(4000)]
    base = prose(150)
    texts += [base, base, base + " more", base.replace("the", "a", 2), base.upper()]
    texts += [f"{prose(30)}\n  {LONG_LINE.upper() if k % 2 else LONG_LINE}\t\n{prose(k)}\n" for k in range(8)]
    texts += [prose(60) + base[100:500] + prose(40) for _ in range(5)]
    return texts + ["And And And " * 40, "ab" * 300]


@pytest.fixture(scope="module")
def rows():
    return [(k, text, [None, "en", "de"][k % 3], None if k == 4 else f"s{k % 2}", "clash") for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages(spark, docs, rows):
    long = rows[9][1]
    items = [(1, long[50:300]), (2, "One!"), (3, None), (None, long[300:600]), (5, ""), (1, long[50:300]), (6, "absent words only here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[i : i + 13])].add(item)
    expected = {}
    for k, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        expected[k] = (len(words), len(hit), sorted(str(x) for x in found if x is not None))
    for block in (200_000, 60):
        found = decontaminate.find_benchmark_passages(docs, benchmark, docs.columns, block_windows=block)
        got = {r[0]: tuple(r[1:]) for r in found.select("row.doc_id", "n_words", decontaminate.count_hits(), "items").collect()}
        assert got == expected
    cleaned = decontaminate.remove_passages(decontaminate.find_benchmark_passages(docs, benchmark, docs.columns))
    assert cleaned.columns == docs.columns
    again = decontaminate.find_benchmark_passages(cleaned, benchmark, ["doc_id"])
    assert again.where(decontaminate.count_hits() > 0).count() == 0


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(3)
    bits = ["'", "s", "re", "ve", "l", "ll", " ", "  ", "\n", "\t", " ", "a", "É", "1", "!", "<|endoftext|>", "😀", "́"]
    made = [(k, "".join(rng.choices(bits, k=k % 40))) for k in range(1500)] + [(k + 9999, r[1]) for k, r in enumerate(rows)]
    counted = tokens.count_tokens(docs.sparkSession.createDataFrame(made, "doc_id long, text string"), ["doc_id"], file)
    got = {r[0]: r[1] for r in counted.select("row.doc_id", "n_tokens").collect()}
    assert got == {k: len(tokenizer.encode(text or "", add_special_tokens=False)) for k, text in made}


def test_simhash_groups(docs, rows):
    prints = simhash.fingerprints(docs, ["doc_id"]).select("row.doc_id", "fingerprint")
    got = {r.doc_id: r.fingerprint & (2**64 - 1) for r in prints.collect()}
    for k, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        assert got[k] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.near_duplicates(prints.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8192, 8])
def test_near_fingerprints_are_all_linked(spark, block):
    rng = random.Random(5)
    prints = [0, 0, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(300):  # chains of copies that differ in up to six bits
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(k, int(np.uint64(p).view(np.int64))) for k, p in enumerate(prints)], "doc_id long, fingerprint long")
    found = table.join(simhash.near_duplicates(table, block_members=block), "fingerprint")
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_one_of_near_duplicates_stays_whatever_their_ids(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(4)]
    made = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([made[0], made[2], made[4], made[7]])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 0) for k in range(60)}


def _drop_lines(rows, min_docs=5, min_chars=40):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    held = collections.defaultdict(set)
    for k, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(k)
    stays = lambda k, x: len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == k
    return {k: text and "\n".join(x for x in text.split("\n") if stays(k, x)) for k, text, *_ in rows}


def test_line_dedup_can_be_undone(docs, rows):
    result = lambda table, index: {r[0]: r[1] for r in lines.drop_repeated_lines(table, index).select("row.doc_id", "lines.text").collect()}
    whole = _drop_lines(rows)
    assert result(docs, lines.build_index(docs)) == whole != {r[0]: r[1] for r in rows}
    some, rest = docs.where("doc_id % 4 <> 1"), docs.where("doc_id % 4 = 1")
    index = lines.add_documents(lines.build_index(some), rest)
    assert result(docs, index) == whole
    assert result(some, lines.remove_documents(index, rest)) == _drop_lines([r for r in rows if r[0] % 4 != 1])


def test_a_full_shard_keeps_a_single_filter(spark):
    line = lambda k: f"Line {k} is long enough to be shared by many documents."
    few, many = "\n".join(map(line, range(3))), "\n".join(map(line, range(3, 400)))
    docs = spark.createDataFrame([(k, few if k < 5 else many) for k in range(10)], "doc_id long, text string")
    index = lines.add_documents(lines.build_index(docs.where("doc_id < 5")), docs.where("doc_id >= 5"))
    assert index.repeated.count() == 400 and index.filters.count() == index.n_shards == 1
    held = CuckooFilter.load(index.filters.first().slots)
    assert held.contains(np.array([r.key_a for r in index.repeated.collect()]).view(np.uint64)).all()
    index = lines.remove_documents(index, docs.where("doc_id < 5"))
    held = CuckooFilter.load(index.filters.first().slots)
    assert held.contains(np.array([r.key_a for r in index.repeated.collect()]).view(np.uint64)).all()


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    inside, outside = (rng.integers(0, 2**63, 20_000).astype(np.uint64) for _ in range(2))
    made = CuckooFilter.load(CuckooFilter.of(inside).dump())
    assert made.contains(inside).all() and made.contains(outside).mean() < 0.002
    made.delete(inside[:5000])
    assert made.contains(inside[5000:]).all() and made.contains(inside[:5000]).mean() < 0.002


def test_quality_statistics(docs, rows):
    measured = quality.measure(docs, ["doc_id"], quality.language_references(docs))
    got = {r[0]: tuple(r[1:]) for r in measured.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for k, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        worded = [x for x in text.split("\n") if x.strip(SPACE)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert got[k] == (len(words), sum(map(len, words)), symbols, len(worded) - len(set(worded)), len(repeated))


def test_quality_distance_tells_junk_from_prose(spark):
    prose = "The old house by the river was sold, and nobody in the village knew who had bought it. " * 5
    junk = "### $$$ %%% *** &&& @@@ ||| <<< >>> !!! " * 10
    docs = spark.createDataFrame([(k, prose + str(k), "en") for k in range(30)] + [(99, junk, "en"), (100, "###", "en")], "doc_id long, text string, lang string")
    far = quality.measure(docs, ["doc_id"], quality.language_references(docs)).where(quality.diverges())
    assert [r[0] for r in far.select("row.doc_id").collect()] == [99]
    unknown = docs.withColumn("lang", F.lit(None))
    assert quality.measure(unknown, ["doc_id"], quality.language_references(unknown)).where(quality.diverges()).count() == 0


def test_short_keyword_lists_are_told_from_short_prose(spark):
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in", "was", "it", "that", "for", "on"]
    rare = ["".join(rng.choices("abcdefghilmnoprstu", k=7)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n))
    made = [(k, prose(30 + k), "en") for k in range(300)] + [(1000 + k, " ".join(rng.sample(rare, 100 + k)), "en") for k in range(5)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    far = quality.measure(docs, ["doc_id"], quality.language_references(docs)).where(quality.diverges())
    assert sorted(r[0] for r in far.select("row.doc_id").collect()) == [1000, 1001, 1002, 1003, 1004]


def test_repeated_passages(docs, rows):
    count = collections.Counter(t[p : p + 200] for _, text, *_ in rows for t in [(text or "").encode()] for p in range(len(t) - 199))
    left = passages.remove_repeated_passages(docs, ["doc_id"])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()}
    for k, text, *_ in rows:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - 199) if count[data[p : p + 200]] > 1 for q in range(p, p + 200)}
        runs = sum(q - 1 not in gone for q in gone)
        assert got[k] == (len(data), len(gone), runs, bytes(b for q, b in enumerate(data) if q not in gone))


def test_mix_holds_every_document_and_repeats_small_sources(spark):
    made = [(k, "w " * 20, "big" if k % 8 else "small") for k in range(800)] + [(900, None, None), (901, "", "big")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, ["doc_id"], block_docs=50).select("row.doc_id", "epoch", "n_tokens")
    times = collections.Counter(r.doc_id for r in mixed.collect())
    assert set(times) == {r[0] for r in made}
    assert {times[k] for k, _, source in made if source == "big"} == {1}
    small = [times[k] for k, _, source in made if source == "small"]
    assert max(small) - min(small) <= 1 and 1 < sum(small) / len(small) <= 4
    few = mixing.mix_sources(docs, ["doc_id"], budget_tokens=4000, block_docs=50).agg(F.sum("n_tokens")).first()[0]
    assert 3900 <= few <= 4000


def test_url_rules(spark):
    pages = [(1, "https://www.Example.NET/en/a?x"), (2, "http://a.net/"), (3, "http://a.net"), (4, None), (5, "no url"), (6, "https://x.org/fr/casino"),
             (7, "https://x.org/en/casino-1"), (8, "https://myexample.com/de/"), (9, "https://example.com/de/#a"), (9, "https://example.com/de/#a")]
    rules = urls.site_rules(spark, [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")])
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules.union(urls.word_rules(spark, ["casino"])))
    got = sorted((r[0], r[1], r[2]) for r in judged.select("row.page_id", F.coalesce("rule", F.lit("-")), "verdict").collect())
    assert got == [(1, "example.net/en/", "allow"), (2, "net/", "block"), (3, "-", "allow"), (4, "-", "allow"), (5, "-", "allow"), (6, "org/fr/", "allow"),
                   (7, "casino", "block"), (8, "-", "allow"), (9, "example.com/de/", "block"), (9, "example.com/de/", "block")]


def test_unwanted_urls_of_all_categories(spark):
    block = ["https://best-bets.example.com/1", "http://adult.example.org", "http://m.ads.example.net/en", "http://spam.example.com/x", "http://pills24.pills.example.com",
             "http://a.example.com/online-poker/", "http://mypornsite.example.com/", "http://BestCasino77.example.com/"]
    allow = ["http://a.example.com/adult-education", "http://pornic.example.com/", "http://a.example.com/how-to-stop-spam", "http://abets.example.com/", "http://socialism.example.com/", "http://roadservice.example.com/"]
    pages = spark.createDataFrame([(u,) for u in block + allow], "url string")
    judged = urls.judge_urls(pages, unwanted.unwanted_rules(spark))
    assert {r[0] for r in judged.where("verdict = 'block'").select("row.url").collect()} == set(block)


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home of many links here</a></nav><div class='ad'>Buy this now</div>{}"
            "<footer>&copy; all rights</footer><script>var t='</p>'</script></body></html>")
    main = "<article><h1>A &amp; B</h1><p>One  <b>two</b>\n three<p>four<div class=comments><p>first!</div></article>"
    bare = "<h1>Plain</h1><p>No element marks this text but it has many words</p>"
    pages = spark.createDataFrame([(k, page.format(main)) for k in range(20)] + [(90, page.format(bare)), (91, None), (92, "")], "page_id long, html string")
    found = html.extract_main_text(pages, html.learn_tag_weights(pages), ["page_id"])
    got = {r[0]: r[1] for r in found.select("row.page_id", "main_text").collect()}
    assert got[0] == "A & B\nOne two three\nfour"
    assert got[90] == "Plain\nNo element marks this text but it has many words"
    assert got[91] == got[92] == ""


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "post category-social", "no-comments entry", "page menu"])
def test_wrappers_of_the_main_text_stay(wrapper):
    page = f"<body><nav>Home</nav><div class='{wrapper}'><p>The whole text of this page</div><div class='wide promo'>Buy now</div></body>"
    assert html.main_text(page, {}, unknown=-1) == "The whole text of this page"


def test_long_comments_beside_an_article_go():
    page = "<article><p>A short text</article><div class=comments>" + "<p>I think so too" * 9 + "</div>"
    assert html.main_text(page, {}, unknown=-0.1) == "A short text"


@pytest.mark.parametrize("aside", ["<p class=promo>Buy", "<ul><li class=share>Send<li>", "<ul><li class=share>Send</ul>", "<table><tr><td id=ad>Buy<td></table>"])
def test_asides_without_end_tag_end_where_html_ends_them(aside):
    assert html.main_text(f"<div>{aside}<p>One two three four five six seven eight nine</div>", {}, unknown=-0.1) == "One two three four five six seven eight nine"


def test_weight_of_a_tag_does_not_depend_on_the_number_of_other_names(spark):
    custom = "".join(f"<x-{k}>a</x-{k}>" for k in range(1200))
    made = [(k, f"<body><article>{custom * 2}<dfn>b</dfn></article></body>") for k in range(2)]
    weights = html.learn_tag_weights(spark.createDataFrame(made, "page_id long, html string"))
    assert {"dfn", "/dfn", "custom", "/custom"} <= set(weights) and len(weights) < 10


def test_languages_of_held_out_documents(spark):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = language.learn_languages(source.where(~held_out))
    found = language.detect_language(source.where(held_out), languages, ["lang"])
    assert found.select(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.detect_language(odd, languages, ["doc_id"]).collect()} == {"und"}


def test_empty_tables(spark, none):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_passages(none, benchmark, ["doc_id"]).count() == 0
    assert lines.drop_repeated_lines(none, lines.build_index(none)).count() == 0
    assert quality.measure(none, ["doc_id"], quality.language_references(none)).count() == 0
    assert passages.remove_repeated_passages(none, ["doc_id"]).count() == 0
    assert mixing.mix_sources(none, ["doc_id"]).count() == 0
    assert language.detect_language(none, language.learn_languages(none), ["doc_id"]).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html.extract_main_text(pages, html.learn_tag_weights(pages), ["page_id"]).count() == 0
    assert urls.judge_urls(pages, urls.word_rules(spark, ["casino"])).count() == 0


def test_kept_digest_is_of_the_remaining_text(spark, tmp_path, rows):
    from patfold.llm import queries

    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {k: hashlib.sha256((text or "").encode()).hexdigest() for k, text in _drop_lines(rows).items()}
    assert {r.doc_id: r.kept_sha256 for r in queries.repeated_lines(spark, str(tmp_path)).collect()} == expected
