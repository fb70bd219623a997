import random

import numpy as np
import pytest

from riskweave.llm import word_runs


def plain_runs(words):
    """Runs straight from their definition."""
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                part = words[start:start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def runs_of(*texts):
    bounds = np.cumsum([0, *map(len, texts)])
    found = word_runs.text_runs(np.array([w for text in texts for w in text], np.int64), bounds)
    return [found.get(k, []) for k in range(len(texts))]


def made_up(seed):
    """Random words of a small vocabulary with repeats put in, some of them broken by a word."""
    pick = random.Random(seed)
    words = []
    while len(words) < pick.choice([5, 60, 400]):
        part = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.choice([1, 2, 5, 16, 17, 33, 70]))]
        words += part * pick.choice([1, 2, 3, 4, 9]) + part[:pick.randrange(len(part) + 1)]
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = 99
    return words


def test_runs_of_made_up_words():
    texts = [made_up(seed) for seed in range(250)]
    assert runs_of(*texts) == [plain_runs(text) for text in texts]
    assert sum(map(len, runs_of(*texts))) > 100  # enough to compare


@pytest.mark.parametrize("words", [[], [1], [1] * 23, [1] * 24, [1] * 3000, [1, 2] * 12, list(range(8)) * 3, list(range(9)) * 3, list(range(9)) * 2 + list(range(8)),
                                   ([0] * 20 + [1] + [0] * 20 + [2]) * 3])
def test_limits(words):
    assert runs_of(words, words) == [plain_runs(words)] * 2


def test_only_the_first_period_stays(spark, odd_documents, no_documents):
    text = "Start here. " + "one  two\tthree " * 10 + "two the end"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, "a " * 30)], "doc_id long, text string")
    found = word_runs.find_runs(docs).withColumn("best", word_runs.strongest("runs")).collect()
    assert [row.collapsed for row in found] == ["Start here. one two three two the end"] * 2 + ["", "", "a"]
    assert [row.best and tuple(row.best) for row in found] == [(2, 30, 3), (2, 30, 3), None, None, (0, 30, 1)]
    assert word_runs.find_runs(odd_documents).count() == odd_documents.count()
    assert word_runs.find_runs(no_documents).count() == 0
