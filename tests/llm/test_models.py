import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from submetrics.llm import classifier, neighbours, quality


def test_quality_measures_match_a_direct_count(texts, vocabularies):
    rows, frame = texts
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sorted(quality.score_quality(frame, path).collect(), key=lambda r: r.doc_id)
    for (doc, text), r in zip(sorted(rows, key=lambda x: x[0]), found, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        marked = {i + k for i, t in enumerate(zip(words, words[1:], words[2:], strict=False)) if triples[t] > 1 for k in range(3)}
        assert (r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) == (doc, len(words), sum(map(len, words)), len(marked))
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert r.n_dup_lines == len(lines) - len(set(lines))
        tokens = [t for w in words for t in model.encode(w)]
        if tokens:
            counts = np.array([*Counter(tokens).values()]) / len(tokens)
            expected = (r.word_chars / len(tokens), np.mean([model.is_byte(t) or t == model.unk_id() for t in tokens]), -(counts * np.log2(counts)).sum())
            assert (r.chars_per_token, r.fallback_share, r.token_entropy) == pytest.approx(expected)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(words) < 50 or 100 * len(marked) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.score_quality(frame.limit(0), path).collect() == []
    kept = quality.keep_good(frame, path)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in found if r.kept)


def test_fertility_bands_reject_encoded_data_and_keep_prose(spark, vocabularies):
    rng = np.random.default_rng(2)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    prose = ("The river rose after three days of rain and the lower fields went under water again. Farmers moved "
             "their animals to the hill and waited there until the bridge was safe to cross. Nobody in the village "
             "could remember a spring as wet as this one, although older people spoke of a flood long ago.")
    rows = [(1, prose), (2, " ".join("".join(rng.choice(letters, 60)) for _ in range(80)))]
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"),
                                  os.path.join(vocabularies, "piece_bpe_32k.model")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {1: (False, True), 2: (False, False)}


def test_measured_bands_reject_what_only_fertility_shows(spark, vocabularies):
    # Made-up prose, and the same with marks glued to its words, which no word rule notices.
    rng = np.random.default_rng(3)
    words = ("the river rose after three days of rain and lower fields went under water again farmers moved their animals to "
             "hill waited there until bridge was safe nobody in village could remember spring as wet this one although older").split()
    plain = [" ".join(rng.choice(words, 200)) for _ in range(400)]
    noisy = [" ".join(w + rng.choice(["", "~^", "=;"]) for w in rng.choice(words, 200)) for _ in range(20)]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + noisy)], "doc_id long, text string, lang string")
    rows = quality.score_quality(frame, os.path.join(vocabularies, "piece_bpe_32k.model")).collect()
    assert not any(r.base_failed for r in rows)
    kept = {r.doc_id for r in rows if r.kept}
    assert len(kept & set(range(400))) >= 396 and not kept & set(range(400, 420))


def test_main_script_counts_every_letter(monkeypatch):
    # Lines of fixed width that hold a digit in every tenth column.
    table = "1abcdefgh\n" * 2000
    for size in (quality.SLICE_BYTES, 7):
        monkeypatch.setattr(quality, "SLICE_BYTES", size)
        assert quality.main_script(table) == "latin"
        assert [quality.main_script(t) for t in ("Привет, мир", "καλημέρα", "语言モデル", "abc где", "12 😀", "")] == [
            "cyrillic", "greek", "han", "other", "other", "other"]


def test_classifier_on_held_out_labels(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    rows = classifier.run_classify_quality(spark, data).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.97
    assert rows.predicted[rows.quality == 1].mean() > 0.97


def test_fitting_reads_whole_texts(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i}n{k}" for k in range(3000)), i % 2) for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    monkeypatch.setattr(classifier, "fit", lambda texts, labels: texts)
    found = classifier.fit_quality(frame.drop("quality"), frame.drop("text"))
    chosen = [r.doc_id for r in frame.where(~classifier.held_out()).orderBy("doc_id").collect()]
    expected = [classifier.feature_counts(classifier.words_of(rows[i][1])) for i in chosen]
    assert len(found) == len(expected) > 0
    assert all((a == b).all() for x, y in zip(found, expected, strict=True) for a, b in zip(x, y, strict=True))


def test_classifier_answers_for_odd_texts(texts):
    rows, frame = texts
    one_class = classifier.fit([classifier.feature_counts([b"a"])], np.array([1]))
    scores = classifier.score_documents(frame, one_class).collect()
    assert len(scores) == len(rows) and all(r.score > 0.5 for r in scores)
    assert classifier.score_documents(frame, classifier.fit([], np.array([]))).first().score == 0.5
    assert classifier.keep_scored(frame, one_class).columns == frame.columns


def test_long_words_count_with_every_letter(monkeypatch):
    word = ("语言模型" * 30 + "训练数据" * 30).encode()

    def key(gram):
        total = 0
        for letter in gram:
            total = (total * classifier.NEXT_LETTER + ord(letter)) % 2**32
        return total

    def grams(words):
        marked = [f" {w.decode()} " for w in words]
        return sorted(key(w[i:i + n]) for w in marked for n in (2, 3, 4) for i in range(len(w) - n + 1))

    monkeypatch.setattr(classifier, "_rows", lambda keys: keys)
    for size in (1 << 18, 50, 1):
        monkeypatch.setattr(classifier, "SLICE_LETTERS", size)
        for words in ([word], [b"a", word, b"bc", b"def"], []):
            found = np.concatenate(list(classifier.features(words))[2:]).tolist()
            assert sorted(found) == grams(words)


def test_order_of_words_counts():
    rng = np.random.default_rng(6)
    names = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    ordered = [[w for k in rng.integers(0, 25, 60) for w in (names[k], names[(k + 1) % 25])] for _ in range(200)]
    shuffled = [rng.permutation(words).tolist() for words in ordered]
    texts = [" ".join(words) for pair in zip(ordered, shuffled, strict=True) for words in pair]
    labels = np.array([1, 0] * 200)
    model = classifier.fit([classifier.feature_counts(classifier.words_of(t)) for t in texts[:300]], labels[:300])
    scores = classifier.probabilities(texts[300:], model)
    assert (scores[::2, None] > scores[1::2]).mean() > 0.9


def test_texts_that_differ_late_in_a_long_word_score_apart():
    # Made-up unbroken runs that share their first 60 bytes.
    good, bad = ["语言模型" * 5 + part * 40 for part in ("训练数据", "垃圾广告")]
    counts = [classifier.feature_counts(classifier.words_of(text)) for text in (good, bad) * 20]
    model = classifier.fit(counts, np.array([1, 0] * 20))
    scores = classifier.probabilities([good + "一", bad + "一"], model)
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 4000)] + 0.4 * rng.normal(size=(4000, 16))
    vectors[3000:3600] = vectors[0]  # a hot vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id % 20 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 4000, 20))
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 21))
        assert group.score.to_numpy() == pytest.approx(scores[group.vec_id])
        if query == 0 or 3000 <= query < 3600:
            ties = group[np.isclose(group.score, scores[query])].vec_id.tolist()
            assert ties == sorted(ties)
        best = -np.sort(-np.delete(scores, query))[19]
        hits += (group.score >= best - 1e-9).sum()
    assert hits / len(found) >= 0.9
    assert neighbours.search(frame.limit(0), frame).collect() == []


def test_few_vectors_are_all_found(spark):
    frame = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id = 0")).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3, 4]
