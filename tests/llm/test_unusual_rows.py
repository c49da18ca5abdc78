"""Rows that are rare in a corpus but must not stop a job; all texts are made up."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from parcelworks.llm import chat, decontamination, pii, quality, simhash, textbatch, tokens, toxicity


def test_numbers_with_thousands_of_zeros():
    zeros = "0" * 5000
    assert [k for k, *_ in pii.find_spans(f"at {zeros}.{zeros}1.2.3 and 1.2.3.{zeros}256")] == ["ip"]


def test_long_unbroken_texts_have_the_library_ids():
    rng, spec = random.Random(1), tokens.read_tokenizer("word_bpe_49k.json")
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 3000))) for letters in ("ab", "aaab", "theinan", "etaoinshrdlu") for _ in range(20)]
    texts.append("".join(rng.choices("etaoin", k=60_000)))
    library, own = Tokenizer.from_str(spec), tokens.WordIds(spec)
    for part in textbatch.text_slices(pa.array(texts)):
        ids, bounds = own.encode(part.data, part.offsets)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            library.encode(t, add_special_tokens=False).ids for t in texts[part.first:part.last]]


def test_documents_without_an_id_or_with_a_repeated_one(spark):
    poem = "one two three four five six seven eight"
    docs = spark.createDataFrame([(None, "words that no other document has here"), (None, poem), (4, poem), (2, poem), (2, poem), (7, "x")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, None), (None, 2), (4, 2), (2, 2), (7, 7)}
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {i for i, _ in kept} == {None, 2, 7}


def test_each_row_is_judged_by_its_own_text(spark):
    good, bad = "a calm river ran by the old mill", "win win cash cash now now"
    rows = [(k, good if k % 2 else bad) for k in range(60)] + [(1, bad), (None, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int")
    training = docs.where("doc_id <> 1")
    model_labels = labels.where("doc_id <> 1")
    assert quality.train_quality_model(training, model_labels).any()
    kept = quality.drop_low_quality(docs, model_labels)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(((i, t) for i, t in rows if t == good), key=str)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_toxic_texts_without_words_teach_nothing(spark):
    docs = spark.createDataFrame([(k, " \n" if k % 2 else "plain words here") for k in range(20)], "doc_id long, text string")
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).count() == 20


def test_items_of_one_or_two_words_mark_no_document(spark):
    docs = spark.createDataFrame([(1, "he said yes to it"), (2, "is it raining today my friend")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "said yes"), (3, "Is it raining")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_copies(docs, items).collect()] == [(2, 3)]


def test_events_without_a_conversation_and_with_equal_numbers(spark):
    events = [(None, 1, 1, "start", "user", "hi"), (1, 1, 1, "start", "assistant", ""), (1, 2, 1, "delta", None, "old"),
              (1, 2, 1, "edit", None, "new"), (1, 3, 1, "delta", None, "er")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, event string, role string, text string")
    assert {(r.conv_id, r.text) for r in chat.fold_events(log).collect()} == {(None, "hi"), (1, "newer")}
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.conversation_digests(log).collect()} == {(None, 1, 0), (1, 1, 5)}
    assert chat.conversation_digests(log.where("conv_id is null")).count() == 1
