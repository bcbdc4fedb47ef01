"""Jobs over windows and neighbouring readings give the same result however the stream is cut, late rows included."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from rivulet.plans.streams import topic_running_word_count
from rivulet.sources.tables import TOPIC_SCHEMA

START = datetime(2024, 5, 6, 10, 0, tzinfo=timezone.utc)


def lines(n=260):
    # Made-up lines for this test: late and early times, lines that do not parse, and arrivals far behind the others.
    rng, out = random.Random(3), []
    for i in range(n):
        arrival = START + timedelta(seconds=i * 2 - (200 if i % 41 == 40 else rng.randrange(12)))
        ts = int(arrival.timestamp() * 1000) - rng.choice([0, 0, 500, 20_000, 90_000])
        value = rng.choice([f"hot,{ts},{rng.choice([20.0, 31.5, 20.5, 'NaN'])}"] * 6 + [f"s2,{ts},11.0", f"s2,{ts},1e9", "no reading", f"hot,{2 ** 62},1.0"])
        out.append((i * 3, "f", i, value, arrival))
    return out


def messages(partition, first, texts):
    """Made-up topic messages, one every seven minutes."""
    return [(None, None if text is None else text.encode(), "words", partition, i, START + timedelta(minutes=first + 7 * i), 0)
            for i, text in enumerate(texts)]


def test_running_counts_follow_the_order_of_messages_across_partitions(spark, scratch):
    drops = [messages(0, 0, ["a b a", "a"] * 4), messages(1, 3, ["b", "c a", None] * 3), messages(2, -50, ["a b"]), messages(3, 500, ["a b"])]
    for drop in drops:
        spark.createDataFrame(drop, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/t/word_topic")
        found = topic_running_word_count(spark, f"{scratch}/t", folder=f"{scratch}/job")
    counts, want = Counter(), []
    for message in sorted((m for drop in drops for m in drop), key=lambda m: (m[5], m[3], m[4])):
        for pos, word in enumerate(message[1].decode().split(" ") if message[1] else []):
            counts[word] += 1
            want.append((message[3], message[4], pos, word, counts[word]))
    assert sorted(map(tuple, found.collect())) == sorted(want)
