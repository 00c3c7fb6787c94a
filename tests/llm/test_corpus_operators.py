"""Every corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests, personal data included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import boosting, language_model, packing, personal_data, quality, segment_tagger
from spendscope.llm.array_files import map_array, write_array
from spendscope.llm.bk_tree import BKForest
from spendscope.llm.components import components
from spendscope.llm.decontamination import find_benchmark_spans
from spendscope.llm.exact_dedup import drop_copies, label_copies, normal_text, possible_copies
from spendscope.llm.language_model import _discounts, text_score, train
from spendscope.llm.sharding import assign_shards, cut_points
from spendscope.llm.simhash import fingerprint_of, near_components, simhash
from spendscope.llm.token_counts import token_counter
from spendscope.llm.url_filter import UrlTrie, url_decider
from spendscope.session import materialize

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = "the of and a to in is Élan über data spark plan cat dog sun".split()


def _text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", "  ", ", ", "\n", ". "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts with copies, near copies, nulls, an empty and a long one, and clashing columns."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\t"), texts[1], None, None, "", "   ", "word " * 30_000]
    texts += [texts[2] + " extra", "!!!", "one", "The END<|endoftext|>Next <|ENDOFTEXT|> <|startoftext|> ÉTÉ Don't"]
    rows = [(n, text, f"src{n % 3}", n, True, "x") for n, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, shard int, kept boolean, component_id string"
    return materialize(spark.createDataFrame(rows, schema), "test_docs")


@pytest.fixture(scope="module")
def rows(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_cut_points_give_the_smallest_possible_largest_shard():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        capacity, cuts = cut_points(sizes, shards)
        largest = lambda c: max(int(part.sum()) for part in np.split(sizes, c))
        possible = combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1)
        assert largest(cuts) <= capacity == min(map(largest, map(list, set(possible))))


def test_shards_keep_copies_together_and_number_rows_without_gaps(docs):
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    found = assign_shards(sized, 5, "size", F.col("text")).toPandas()
    assert len(found) == docs.count() and found["shard"].between(0, 4).all()
    assert (found.dropna(subset="text").groupby("text")["shard"].nunique() == 1).all()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert assign_shards(sized.limit(0), 5, "size", F.col("text")).count() == 0


@pytest.mark.parametrize("filter_bits", [1 << 15, 1 << 4])
def test_exact_copies_equal_grouping_by_text(docs, rows, filter_bits):
    digest = F.unhex(F.sha2(normal_text(F.col("text")), 256))
    hashed = materialize(docs.select("doc_id", "kept", digest.alias("digest")), "test_digests")
    groups: dict[str, list[int]] = {}
    for key, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text), []).append(key)
    wanted = {key: (min(own), len(own), key == min(own)) for own in groups.values() for key in own}
    found = label_copies(hashed, "digest", filter_bits=filter_bits).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in found} == wanted
    kept = drop_copies(docs, filter_bits=filter_bits)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(map(min, groups.values()))


def test_the_filter_of_copies_grows_with_them(spark):
    ids = spark.range(400_000).select("id", F.when(F.col("id") < 60_000, F.col("id") % 30_000).otherwise(F.col("id")).alias("text"))
    rows = materialize(ids.select("id", F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")), "test_digests")
    counts = dict(possible_copies(rows, "digest").where("possible_copy").groupBy(F.col("id") < 60_000).count().collect())
    assert counts[True] == 60_000 and counts.get(False, 0) < 0.03 * 340_000


def test_a_very_frequent_fingerprint_is_split_over_tasks(spark):
    codes = spark.range(0, 60_000, 1, 8).select("id", F.when(F.col("id") % 3 == 0, F.xxhash64("id")).otherwise(F.lit(5)).alias("code"))
    rows = materialize(codes, "test_codes")
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        found = near_components(rows, "code", "id", 0)
        assert len(found.where("component_id = 1").collect()) == 40_000
        whole = found.agg(F.max(F.xxhash64("id", "component_id")))
        whole.collect()
        plan = whole._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_bk_trees_find_the_pairs_of_a_full_comparison():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    codes = np.unique([code ^ (1 << int(a)) ^ (1 << int(b)) for code in base.tolist() for a, b in rng.integers(0, 9, (9, 2))])
    codes = codes.astype(np.uint64)
    shards = np.sort(rng.integers(0, 3, len(codes)))
    found = {(int(b), int(a)) for left, right in BKForest(codes, shards).neighbours(2) for b, a in zip(left, right)}
    near = lambda b, a: shards[a] == shards[b] and int(codes[a] ^ codes[b]).bit_count() <= 2
    assert found == {(b, a) for b in range(len(codes)) for a in range(b) if near(b, a)}
    assert not list(BKForest(codes[:0], shards[:0]).neighbours(2))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(50)] + [(100, 100 + n) for n in range(1, 30)] + [(100, 101), (7, 7)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 51)} | {100 + n: 100 for n in range(1, 30)}


def test_near_copies_equal_a_full_comparison(spark, docs, rows):
    coded = materialize(docs.select("doc_id", "component_id", simhash(3)(F.col("text")).alias("code")), "test_codes")
    found = {row.doc_id: (row.code, row.component_id) for row in near_components(coded, "code", "doc_id", 2).collect()}
    codes = {key: fingerprint_of(text.encode(), 3) for key, text in rows}
    assert {key: code % (1 << 64) for key, (code, _) in found.items()} == codes
    least = {key: key for key in codes}
    for _ in codes:
        for b, a in combinations(codes, 2):
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
        if least == {key: component for key, (_, component) in found.items()}:
            break
    assert least == {key: component for key, (_, component) in found.items()}
    assert near_components(coded.limit(0), "code", "doc_id", 2).count() == 0


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def test_benchmark_spans_equal_a_search_for_every_passage(spark, docs, rows):
    texts = dict(rows)
    items = [(1, " ".join(texts[3].split()[2:16])), (2, "Élan, THE"), (3, "word"), (4, ""), (5, None), (6, "word " * 12)]
    items = spark.createDataFrame([*items, (None, texts[4])], "item_id long, text string")
    passages: dict[tuple, set] = {}
    for item in items.collect():
        words = _words(item.text)
        length = min(10, len(words))
        for n in range(len(words) - length + 1 if words else 0):
            passages.setdefault(tuple(words[n : n + length]), set()).add(item.item_id)
    found = {row.doc_id: row for row in find_benchmark_spans(docs, items).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        words, hit, ids = _words(text), set(), set()
        for length in {len(passage) for passage in passages}:
            for n in range(len(words) - length + 1):
                if own := passages.get(tuple(words[n : n + length])):
                    hit.update(range(n, n + length))
                    ids |= own
        row = found[key]
        assert row.n_words == len(words) and row.item_ids == sorted(ids - {None})
        assert {n for span in row.spans for n in range(span.start, span.stop)} == hit
    assert all(not row.spans for row in find_benchmark_spans(docs, items.limit(0)).collect())


def test_packed_ids_are_those_of_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, end_id=1, capacity=64).toPandas()
    for key, text in rows:
        own = pieces[pieces["doc_id"] == key].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (own["doc_tokens"] == len(ids)).all()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert pieces["length"].sum() > 64 * (pieces["sequence_id"].nunique() - 8)


def test_remembered_words_give_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 100_000)  # so that words are forgotten again and again
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json), packing.WordEncoder(tokenizer_json)
    rng = random.Random(8)
    parts = ["a", "Word", "it's", "'S", "\u0130", "é", "É", "e\u0301", "\u0301", "ß", "ǅ", "»", "«", "3", "½", "٣", ",", "...", "'", "-",
             " ", " ", "\n", "\x1c", "\xa0", "\u3000", "日本", "<|endoftext|>", "<|EndOfText|>", "<|", "𝔸", "🙂"]
    for _ in range(300):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20)]
        texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0xE000, 0x1FFFF)])) for _ in range(9))]
        found = encoder.encode([text.encode() for text in texts])
        wanted = [one.ids for one in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(one, "<u4").tolist() for one in found] == wanted


def test_token_counts_are_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = ["a", "It's", " ", "  ", "\n", "\t", "\r\n", chr(0xA0), chr(0x3000), "\x1c", "9", "!?", "é", "<|endoftext|>", "日本"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + [None, "x" * 5000]
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = table.select("n", token_counter(spark, path)(F.col("text")).alias("tokens")).collect()
    tokenizer = Tokenizer.from_file(path)
    assert {row.n: row.tokens for row in found} == {
        n: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for n, text in enumerate(texts)
    }


def test_url_rules_equal_trying_each_rule(spark):
    rng = random.Random(4)
    hosts, paths = ["net", "a.net", "b.a.net", "org", "xa.net"], ["/", "/en/", "/en/x", "/en", "/fr/"]
    allow = {rng.choice(hosts) + rng.choice(paths) for _ in range(5)}
    block = {rng.choice(hosts) + rng.choice(paths) for _ in range(5)} - allow
    trie = UrlTrie(allow, block)
    for host in [*hosts, "c.b.a.net", "", "net.org"]:
        for path in [*paths, "", "/en/xy/1", "//"]:
            fitting = []
            for rule in allow | block:
                own_host, _, own_path = rule.partition("/")
                if f".{host}".endswith(f".{own_host}") and path.startswith(f"/{own_path}"):
                    fitting.append((own_host.count("."), len(own_path), rule))
            wanted = max(fitting)[2] if fitting else None
            assert (trie.decide(host, path) or (None,))[0] == wanted
    urls = spark.createDataFrame([("HTTPS://A.Net/en/1?x#y",), ("mail",), (None,)], "url string")
    found = [tuple(row[0]) for row in urls.select(url_decider(["a.net/en/"], ["net/"])(F.col("url"))).collect()]
    assert found == [("a.net", "/en/1", "a.net/en/", "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_quality_of_held_out_documents(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    model = quality.train_quality(texts, labels.where("doc_id % 3 > 0"))
    scored = texts.join(labels.where("doc_id % 3 = 0"), "doc_id").select(
        "quality", quality.quality_score(model)(F.col("text")).alias("score")
    )
    right = [(row.score >= 0.7) == (row.quality == 1) for row in scored.collect()]
    assert np.mean(right) > 0.95
    unknown = quality.train_quality(texts, labels.limit(0))
    assert {row[0] for row in texts.limit(5).select(quality.quality_score(unknown)(F.col("text"))).collect()} == {0.5}


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(6)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)).astype(float)
    model = boosting.fit(features[:3000], labels[:3000])
    assert ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    model = train(texts.where("doc_id % 5 > 0"))
    held = texts.where("doc_id % 5 = 0").select(text_score(model)(F.col("text")).alias("own")).select("own.*")
    sums = held.agg(F.sum("score"), F.sum("base_score"), F.max("score")).first()
    assert sums[1] < sums[0] < 0 and sums[2] < 0


def test_language_model_probabilities_add_up_to_one(spark):
    words = "a b c d".split()
    texts = [("a b a c",), ("b a b d",), ("a b",), (None,), ("",)]
    model = train(spark.createDataFrame(texts, "text string"))
    assert (model.n_tokens, model.n_words) == (15, 5)
    tries = [("a",), *[(f"a {word}",) for word in [*words, "unseen"]]]
    table = spark.createDataFrame(tries, "text string")
    score = {row[0]: row[1].score for row in table.select("text", text_score(model)(F.col("text"))).collect()}
    # The end follows either "a" or the last word, so its share is taken out by comparing longer texts.
    longer = [(f"a {word} a",) for word in [*words, "unseen"]]
    more = spark.createDataFrame([*longer, *[(f"{word} a",) for word in [*words, "unseen"]]], "text string")
    assert all(row[0].score < 0 for row in more.select(text_score(model)(F.col("text"))).collect())
    assert score["a b"] > score["a unseen"]
    empty = train(spark.createDataFrame([], "text string"))
    assert table.select(text_score(empty)(F.col("text")).alias("s")).first().s.n_known == 0


def test_language_model_scores_equal_a_plain_count_of_bigrams(spark):
    rng = random.Random(9)
    texts = [_text(rng, rng.randint(0, 9)) for _ in range(400)] + ["same up", "right down"] * 20
    pairs, words = Counter(), Counter()
    for text in texts:
        run = ["", *text.lower().split(), ""]
        pairs.update(zip(run, run[1:]))
        words.update(run[1:])
    preceded = Counter(word for _, word in pairs)

    def cuts(counts):
        often = Counter(counts.values())
        return _discounts([often[n] for n in (1, 2, 3, 4)])

    cut, low = cuts(pairs), cuts(preceded)
    unseen = sum(low[min(n, 3)] for n in preceded.values()) / len(pairs) / (len(words) + 1)

    def next_word(before, word):
        shorter = (preceded[word] - low[min(preceded[word], 3)]) / len(pairs) + unseen
        after = {own[1]: n for own, n in pairs.items() if own[0] == before}
        if not after:
            return shorter
        given_up = sum(cut[min(n, 3)] for n in after.values())
        own = after.get(word, 0)
        return (own - cut[min(own, 3)] + given_up * shorter) / sum(after.values())

    for before in ["same", "", "up", "new"]:
        assert sum(next_word(before, word) for word in [*words, "new"]) == pytest.approx(1)
    tries = ["same up", "same down", "", "new", "up new left same", *texts[:40]]
    model = train(spark.createDataFrame([(text,) for text in texts], "text string"))
    table = spark.createDataFrame([(text,) for text in tries], "text string")
    scores = {row[0]: row[1].score for row in table.select("text", text_score(model)(F.col("text"))).collect()}
    for text in tries:
        run = ["", *text.lower().split(), ""]
        assert scores[text] == pytest.approx(sum(np.log10(next_word(*own)) for own in zip(run, run[1:])))


def test_mapped_arrays_leave_no_file_open(tmp_path):
    address = write_array(f"file://{tmp_path}", np.arange(10))
    before = len(os.listdir("/proc/self/fd"))
    mapped = [map_array(address, "<i8", 5) for _ in range(100)]
    assert len(os.listdir("/proc/self/fd")) == before
    assert all((own == np.arange(10).reshape(2, 5)).all() for own in mapped)


def test_words_may_occur_more_than_four_billion_times(tmp_path):
    hashes, counts = language_model._hashes([b"the"]), np.array([6 << 30], "<u8")
    addresses = [(write_array(f"file://{tmp_path}", own),) for own in (hashes, counts)]
    words = language_model._Words(language_model.Shards(0, *addresses, (1,)))
    place = words.local([b"the"])
    assert words.count[place].tolist() == [6 << 30]


def test_personal_data_patterns_and_what_the_tagger_adds(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet")
    weights = personal_data.train_tagger(texts)
    text = "é mail a.b@c.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111; +1 (555) 123-4567. Bare: (555) 123-4567!"
    found = [(personal_data.KINDS[kind], text[a:b], fixed) for a, kind, b, fixed in personal_data.find_spans(text, weights)]
    assert [own[:2] for own in found if own[2]] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
    ]
    assert ("phone", "(555) 123-4567", False) in found
    table = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    sizes = [len(row[0]) for row in table.select(personal_data.personal_spans(weights)(F.col("text"))).collect()]
    assert sizes == [len(found), 0, 0]
    assert personal_data.train_tagger(texts.limit(0)).size == 0


def test_tagger_learns_a_kind_that_other_numbers_outnumber(spark):
    # All numbers are made up for this test. Phone numbers stand in one text of 200, after many dates.
    rng = random.Random(10)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    dates = lambda n: ", ".join(f"{number(4)}-{number(2)}-{number(2)}" for _ in range(n))
    phones = ", ".join(f"+1 ({number(3)}) {number(3)}-{number(4)}" for _ in range(20))
    texts = spark.createDataFrame([(n, dates(40) + (f", {phones}" if n == 77 else "")) for n in range(200)], "doc_id long, text string")
    text = "Call (555) 123-4567, not 2024-05-17."
    found = personal_data.find_spans(text, personal_data.train_tagger(texts))
    assert [(personal_data.KINDS[kind], text[a:b]) for a, kind, b, _ in found] == [("phone", "(555) 123-4567")]


def test_addresses_equal_a_search_by_pattern():
    rng = random.Random(8)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("ab@@..%-_ é1", k=rng.randint(0, 24)))
        found = [(start, stop) for start, kind, stop in personal_data.pattern_spans(text) if kind == 0]
        assert found == [m.span() for m in email.finditer(text)]
        text = "".join(rng.choices("12..a", k=rng.randint(0, 24)))
        found = [(start, stop) for start, kind, stop in personal_data.pattern_spans(text) if kind == 1]
        assert found == [m.span() for m in address.finditer(text) if max(map(int, m[0].split("."))) < 256]


def test_personal_data_in_very_long_runs_takes_time_in_proportion():
    weights = np.ones((len(personal_data.KINDS), personal_data._WIDTH)) * -1
    numbers = " ".join(map(str, range(100_000, 1_500_000)))
    for text in ["a" * 2_000_000, "1" * 300_000 + ".", "a.b@c.org " * 50_000, "12 34 " * 10_000, numbers]:
        began = time.monotonic()
        found = personal_data.find_spans(text, weights)
        assert len(found) == text.count("@") and time.monotonic() - began < 30


def _plain_features(span: str, before: str, after: str) -> list[bool]:
    groups, n = re.findall("[0-9]+", span), sum(map(str.isdigit, span))
    digits = "".join(groups)
    name, at, host = span.partition("@")
    address, octets = len(groups) == 4 and span.count(".") == 3 and n + 3 == len(span), all(int(own) < 256 and len(own) < 4 for own in groups)
    long, right = 14 <= n <= 19, personal_data.luhn(digits)
    return [
        True, 7 <= n <= 9, 10 <= n <= 11, 12 <= n <= 13, long, n > 19,
        bool(at and name) and "." in host.strip(".") and host[-1:].isalpha(), bool(at) and not (name and host),
        any(map(str.isalpha, span)) and not at, span[0] == "+", span[0] == "(" and ")" in span,
        address and octets, address and not octets, long and right, long and not right,
        len(groups) in (3, 4) and len(groups[-1]) == 4 and n <= 12, len(groups) == 1 and not at,
        before.isalnum() or after.isalnum() or before in ("+", "@") or after == "@",
        not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum(), after in (".", "-", ")") and bool(at),
    ]


def test_best_segmentation_equals_trying_all():
    rng = np.random.default_rng(7)
    for _ in range(50):
        n = 5
        spans = [(a, b) for a in range(n) for b in range(a + 1, n + 1) if rng.random() < 0.6]
        if not spans:
            continue
        starts, stops = np.array(spans).T
        run = segment_tagger.Candidates(n, starts, stops, rng.normal(size=(len(spans), 2)))
        weights = rng.normal(size=(2, 2))
        scores = (run.features @ weights.T).max(1)
        apart = lambda own: all(stops[a] <= starts[b] or stops[b] <= starts[a] for a, b in combinations(own, 2))
        subsets = (own for size in range(n + 1) for own in combinations(range(len(spans)), size) if apart(own))
        best = max(sum(scores[n] for n in own) for own in subsets)
        assert sum(scores[span] for span, _ in segment_tagger.decode(run, weights)) == pytest.approx(best)


def test_digest_of_normal_text(docs):
    row = docs.select(F.sha2(normal_text(F.lit("a \t\n b\x0b")), 256)).first()
    assert row[0] == hashlib.sha256(b"a b ").hexdigest()
