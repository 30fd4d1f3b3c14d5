import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from submetrics.llm import spelling


def one_apart(word):
    """Every string one edit away, over the letters that the made-up words use."""
    letters = "abcdeé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(texts):
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: sorted((-words[other], other) for other in one_apart(word) if other in words) for word in words}
    form = {word: found[0] for word, found in near.items() if found and -found[0][0] >= 5 * words[word]}
    rows = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root][1]
        rows.append((word, form[word][1] if word in form else None, root, n, len(near[word]),
                     -form[word][0] if word in form else None))
    return sorted(rows)


def random_texts():
    """Made-up words over few letters, so that many are alike; frequencies differ widely."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.choice([5, 6, 6, 7, 8]))) for _ in range(60)]
    words += [draw.choice(sorted(one_apart(draw.choice(words)))) for _ in range(1500)]
    chain = "edcbaedcba " * 700 + "edcbaedcbab " * 130 + "edcbaedcbabb " * 25 + "eedcbaedcbabb " * 5
    return [chain] + [" ".join(draw.choices(words[i % 50:], k=40)) + f" {words[i % 3]}, " * (i % 60) for i in range(900)]


@pytest.mark.parametrize("symbols", [None, 2, 7])
def test_words_equal_brute_force(spark, monkeypatch, symbols):
    if symbols:
        monkeypatch.setattr(spelling, "alphabet_size", lambda words: symbols)
    texts = random_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = sorted(map(tuple, spelling.group_spellings(docs).collect()))
    assert found == brute_force(texts)
    assert ("eedcbaedcbabb", "edcbaedcbabb", "edcbaedcba", 5, 1, 25) in found


def test_odd_texts(spark):
    # Made-up texts: missing and empty ones, digits inside words, letters outside the range, equal counts.
    long = "abcdé" * 10_000
    texts = [None, "", "   ", "12345 !!", "Écoles écoles ÉCOLES " * 5, "abc1defghi straße Straße " * 5, "Łódźabcdef " * 9,
             "aaaaaa aaaaab aaaaac " * 5 + "aaaaad " * 25 + "aaaaae " * 25, *[f"{long} {long}a"] * 5, *[long[1:]] * 40]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = sorted(map(tuple, spelling.group_spellings(docs).collect()))
    words = {row[0]: row[1:] for row in found}
    assert words["écoles"] == (None, "écoles", 5, 1, None) and words["Écoles"][2] == 10
    assert words["aaaaab"] == ("aaaaad", "aaaaad", 5, 4, 25)
    assert words[long] == (long[1:], long[1:], 5, 2, 40) and words[long + "a"] == (None, long + "a", 5, 1, None)
    assert spelling.group_spellings(docs.limit(0)).collect() == []


def test_long_words_are_compared_like_short_ones():
    words = ["", "a", "b", "ab", "ba", "aba", "abab", "baba", "abba", "aab"]
    for a in words:
        for b in words:
            near = a != b and (b in {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for k in (0, 1) for c in ("", "a", "b")})
            assert spelling.one_apart(a, b) == near


def test_neighbourhoods_are_complete_and_distinct():
    keys, owner = spelling.reduced_keys(pa.array(["aabbca", "e", "dddddddd"]), 4, True)
    assert len({*zip(keys.tolist(), owner.tolist(), strict=True)}) == len(keys)


def test_neighbourhoods_are_never_broadcast(spark):
    # A small vocabulary makes Spark expect small joins, though each word has hundreds of neighbours.
    vocabulary = spark.createDataFrame([("spelling", 9), ("speling", 5), ("b" * 70, 5)], "word string, n long")
    near = spelling.near_words(vocabulary, 4)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, near.collect())) == [("speling", "spelling", 9), ("spelling", "speling", 5)]
