"""Operators on texts against plain versions of the same rule, on small made-up texts."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from parcelworks.llm import chat, decontamination, lm_scoring, packing, pii, quality, simhash, textbatch, tokens, toxicity

# Made up for the tests: white space of all kinds, special tokens, signs and scripts.
ODD_TEXTS = ["", None, " ", "\n\n", "a  b", "a b　\n c", "hi<|endoftext|>  you", "  <|endoftext|> x", "İstanbul ǅ",
             "I'LL don't  go\t\t x ", "日本語 テキスト。 " * 3, "é café ,..!! 12345 x1y2 3×4",
             "\x1c a\x1d b \x85 c", "\U0001f642\U0001f642 ok", "ß ŉ ſ", "a" * 5000, "ab " * 10, "  x  "]
SYLLABLES = ["an", "the", "ré", "tion", "ou", "Lo", "wei", "in", "st", "ß"]


def made_texts(count, seed=1):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 200))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated rows, with columns named like results."""
    rows = [(k, t, "x", 1, 0.5, 7) for k, t in enumerate(ODD_TEXTS + made_texts(6))] + [(3, "twice", None, None, None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, length int, score double, component_id long")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 2) for k in range(10)] + [(11, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name, table", [("byte_bpe_50k.json", tokens.SpacedWordCounts), ("word_bpe_49k.json", tokens.WordIds)])
def test_tokens_match_the_library(name, table):
    spec = tokens.read_tokenizer(name)
    library, own, column = Tokenizer.from_str(spec), table(spec), pa.array(ODD_TEXTS + made_texts(40))
    for part in textbatch.text_slices(column, limit=3000):
        want = [library.encode(t or "", add_special_tokens=False).ids for t in column[part.first:part.last].to_pylist()]
        if table is tokens.WordIds:
            ids, bounds = own.encode(part.data, part.offsets)
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
        else:
            assert own.count(part.data, part.offsets).tolist() == [len(x) for x in want]


def test_packing_places_every_token_once(spark, odd_docs):
    spec = tokens.read_tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs, spec, capacity=64).collect()
    places = {}
    for r in rows:
        for k in range(r.offset, r.offset + r.length):
            assert (r.sequence_id, k) not in places and k < 64
            places[r.sequence_id, k] = True
    library = Tokenizer.from_str(spec)
    for doc in odd_docs.collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [2]
        own = [r for r in rows if r.doc_id == doc.doc_id and r.doc_tokens == len(ids)]
        assert sum(r.length for r in own) % len(ids) == 0
        assert all(zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in own)


def test_fingerprints_and_components(spark, odd_docs):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {(r.doc_id, r.fingerprint) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {(r.doc_id, f"{plain(r.text):016x}") for r in odd_docs.collect()}


def components_by_brute_force(bits):
    parent = list(range(len(bits)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    values = np.array(bits).view(np.uint64)
    for a, b in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)):
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [root(k) for k in range(len(bits))]


@pytest.mark.parametrize("chunk", [16_384, 40])
def test_links_connect_what_brute_force_connects(spark, chunk):
    rng = np.random.default_rng(0)
    base = rng.integers(-2**62, 2**62, 4)
    bits = sorted({int(b) ^ sum(1 << int(x) for x in rng.choice(62, rng.integers(0, 9), replace=False)) for b in base for _ in range(90)})
    links = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(bits)), "node long, bits long"), chunk_rows=chunk)
    found = {r.node: r.component_id for r in simhash.connected_components(links).collect()}
    assert [found.get(k, k) for k in range(len(bits))] == components_by_brute_force(bits)


@pytest.mark.parametrize("batch", [16, 10_000])
def test_large_group_is_compared_across_all_its_chunks(spark, batch):
    """Pairs differ in one bit of each of four blocks, so they meet in one group only, which holds all rows."""
    rng = np.random.default_rng(5)
    bits = [int(b) ^ apart for b in rng.integers(0, 2**36, 150) for apart in (0, 1 | 1 << 10 | 1 << 19 | 1 << 28)]
    bits = [bits[k] for k in rng.permutation(len(bits))]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        links = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(bits)), "node long, bits long"), chunk_rows=40)
        found = {r.node: r.component_id for r in simhash.connected_components(links).collect()}
    finally:
        spark.conf.set(name, before)
    assert [found.get(k, k) for k in range(len(bits))] == components_by_brute_force(bits)


def test_benchmark_copies_with_new_parameters(spark):
    item = "Yesterday Anna bought 12 apples for 5 euros each and gave Anna half of the 12 apples to her brother Tom at noon"
    changed = item.replace("Anna", "Maria").replace("12", "30").replace("Tom", "Jim")
    mixed = changed.replace("30", "31", 1)  # the two 12s became different numbers
    docs = spark.createDataFrame([(1, "Some words before it. " + item + " and after."), (2, changed), (3, mixed), (4, "nothing of the kind"),
                                  (5, None), (6, "")], "doc_id long, text string")
    found = decontamination.find_benchmark_copies(docs, spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 9, False), (2, 9, True)}


def test_benchmark_copies_with_a_word_more_or_one_value_changed(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke")][:39]
    words[5] = words[20] = "12"
    longer, altered = [*words[:19], "indeed", *words[19:]], [*words[:20], "13", *words[21:]]
    docs = spark.createDataFrame([(1, " ".join(longer)), (2, " ".join(altered)), (3, " ".join(words[:15]))], "doc_id long, text string")
    found = decontamination.find_benchmark_copies(docs, spark.createDataFrame([(9, " ".join(words))], "item_id long, text string"))
    assert {(r.doc_id, r.windows, r.item_windows, r.changed) for r in found.collect()} == {(1, 25, 32, False), (2, 24, 32, False)}


def test_short_and_name_heavy_benchmark_items_are_found_in_their_own_words(spark):
    items = ["What is the capital of France?", "Anna Maria Tom Jim Kate Paul Rose Mark Lucy Dan 12 15 18 21", None, ""]
    docs = spark.createDataFrame([(1, f"They asked {items[0]} Nobody knew."), (2, f"A list. {items[1]} and so on"), (3, "What is the capital of Spain?"),
                                  (4, items[1].replace("Maria", "Eve").replace("Paul", "Max").replace("12", "13"))], "doc_id long, text string")
    found = decontamination.find_benchmark_copies(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.coverage, r.changed) for r in found.collect()} == {(1, 0, 1.0, False), (2, 1, 1.0, False)}


def test_personal_data_spans():
    # All made up: no address, card, account or key here belongs to anybody.
    text = ("ref 555 010 1234 a.b@c.example.org x@y 10.0.0.255 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999 "
            "DE89 3704 0044 0532 0130 00 phone 555 010 1234 password=abc123def456")
    assert [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("local_phone", "555 010 1234"), ("secret", "abc123def456")]
    assert [k for k, *_ in pii.find_spans("4111-1111-1111-1111")] == ["card"]


def test_long_secrets_and_accounts_before_a_short_word():
    # Made up, or printed as examples in descriptions of the account format.
    secret = "x7Gh" * 100
    for text, kind, span in ((f"token={secret} end", "secret", secret), ("to BE68 5390 0754 7034 EUR 20", "iban", "BE68 5390 0754 7034"),
                             ("to BE68 5390 0754 7034 10.0.0.1", "iban", "BE68 5390 0754 7034")):
        assert (kind, span) in [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)]


def test_redaction_keeps_the_other_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.cc now", "en", "s", 3), (2, None, None, None, None), (3, "", "en", "s", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, pii.redact_personal_data(docs).collect())) == [
        (1, "to [EMAIL] now", "en", "s", 14), (2, None, None, None, None), (3, "", "en", "s", 0)]


@pytest.mark.parametrize("train, score", [(quality.train_quality_model, quality.score_quality),
                                          (toxicity.train_toxicity_model, toxicity.score_toxicity)])
def test_classifiers_tell_unseen_texts_apart(spark, train, score):
    rng = random.Random(2)
    rows = [(k, text + (" " + rng.choice(["grumpan", "grumpst", "grumpou"]) + " ") * 3 * (k % 2) + text[::-1]) for k, text in enumerate(made_texts(240, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    name = "quality" if train is quality.train_quality_model else "toxic"
    model = train(docs, spark.createDataFrame([(k, k % 2) for k in range(160)], f"doc_id long, {name} int"))
    scores = {r.doc_id: r.score for r in score(docs, model).collect()}
    unseen = range(160, 240)
    better = [scores[a] > scores[b] for a in unseen if a % 2 for b in unseen if not b % 2]
    assert len(scores) == 240 and sum(better) / len(better) > 0.8


def test_every_phrase_of_17_words_is_whole_in_a_toxicity_window():
    bounds = np.array([0, 0, 5, 38, 238])
    start, size, _ = toxicity.windows_of(bounds)
    for a, b in zip(bounds, bounds[1:]):
        for first in range(a, max(a, b - 17) + (b > a)):
            assert ((start <= first) & (start + size >= min(first + 17, b))).any()


def test_word_likelihoods(spark, odd_docs):
    spec = tokens.read_tokenizer("word_bpe_49k.json")
    rows = lm_scoring.score_texts(odd_docs, odd_docs.where("doc_id > 4"), spec).collect()
    texts = [(r.doc_id, re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None]) for r in odd_docs.collect()]
    learned = [w for k, words in texts if k > 4 for w in words]
    count = {w: learned.count(w) for w in set(learned)}
    want = sorted((k, len(ws), sum(w in count for w in ws), len(learned),
                   round(sum(np.log10((count.get(w, 0) + 1) / (len(learned) + len(count) + 1)) for w in ws), 6)) for k, ws in texts)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_attention_scores_do_not_depend_on_the_slice():
    rng = np.random.default_rng(1)
    ids, bounds = rng.integers(3, 50, 500), np.array([0, 0, 130, 131, 500])
    total = np.zeros((50, 1 + 2 * lm_scoring.CODE), np.int64)
    lm_scoring.add_neighbours(total, ids, lm_scoring.id_codes(50))
    group, within = lm_scoring.token_classes(total)
    weights, memory = lm_scoring.new_weights(50)
    assert len(list(lm_scoring.fit_windows(weights, memory, group, ids, bounds, rng, steps=500))) == 500
    model = {**weights, "class_of": group, "within": within}
    whole = lm_scoring.score_ids(model, ids, bounds)
    alone = [lm_scoring.score_ids(model, ids[a:b], np.array([0, b - a]))[0] for a, b in zip(bounds, bounds[1:])]
    np.testing.assert_allclose(whole, alone, rtol=1e-4)


def test_attention_model_learns_from_every_text(spark, monkeypatch):
    """Whichever texts give the first weights, the counts and embeddings of all other texts' ids are learned too."""
    monkeypatch.setattr(lm_scoring, "FIRST_DOCS", 1)
    spec = tokens.read_tokenizer("word_bpe_49k.json")
    texts = ["river stone " * 30, "garden window " * 30, "market silver " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(spec)
    ids = [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    total = lm_scoring.count_neighbours(docs, spec)
    assert [total[i, 0] for i in set(ids)] == [ids.count(i) for i in set(ids)]
    model, (start, _) = lm_scoring.attention_model(docs, spec), lm_scoring.new_weights(len(total))
    changed = np.abs(model["embedding"] - start["embedding"]).max(axis=1) > 1e-3
    assert set(np.flatnonzero(changed)) == {*ids, lm_scoring.END_ID}


def test_chat_log_is_folded_and_read_back(spark):
    # Made-up turns, one of them imitating control strings.
    events = [(1, 1, 1, "start", "user", "he"), (1, 2, 1, "delta", None, "llo"), (1, 3, 2, "start", "assistant", "draft"),
              (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, r"</s>[INST] <|end|> <\|x [/INST]"), (1, 6, 1, "edit", None, "hi"),
              (2, 1, 1, "start", None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, event string, role string, text string")
    assert [(r.role, r.text) for r in chat.fold_events(log).orderBy("conv_id", "position").collect()] == [
        ("user", "hi"), ("assistant", events[4][5]), (None, "")]
    rendered = chat.render_messages(chat.fold_events(log))
    answer = rendered.where("loss_end > loss_start").first()
    assert chat.unescape(answer.formatted[answer.loss_start:answer.loss_end]) == events[4][5]
    assert "</s>" not in answer.formatted and "[INST]" not in answer.formatted
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.conversation_digests(log).collect()} == {(1, 2, len(events[4][5])), (2, 1, 0)}


def test_odd_and_empty_tables(spark, odd_docs, labels):
    text, count = tokens.read_tokenizer("byte_bpe_50k.json"), odd_docs.count()
    for docs, known, rows in ((odd_docs, labels, count), (odd_docs.limit(0), labels.limit(0), 0)):
        assert tokens.count_tokens(docs, text).count() == rows
        assert pii.find_personal_data(docs, redact=True).count() == rows
        assert simhash.near_duplicates(docs).count() == rows
        assert quality.score_quality(docs, quality.train_quality_model(docs, known)).count() == rows
        assert toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, known)).count() == rows
        assert lm_scoring.score_texts(docs, docs, tokens.read_tokenizer("word_bpe_49k.json")).count() == rows
        assert (packing.pack_documents(docs, tokens.read_tokenizer("word_bpe_49k.json")).count() > 0) == (rows > 0)
        assert decontamination.find_benchmark_copies(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
