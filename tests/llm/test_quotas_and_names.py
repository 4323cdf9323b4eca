import heapq
import random

from postpulse.llm import mixing, perspectives


def _highest_quotients(targets, seats):
    """Seats given one by one to the source with the highest quotient."""
    given = dict.fromkeys(targets, 0)
    line = [(-target, source) for source, target in targets.items()]
    heapq.heapify(line)
    for _ in range(seats):
        _, source = heapq.heappop(line)
        given[source] += 1
        heapq.heappush(line, (-targets[source] / (2 * given[source] + 1), source))
    return given


def test_quotas_go_to_the_highest_quotients(spark):
    shards = 4
    chance = random.Random(3)
    many = {f"s{i:03}": 20 + 30 * chance.random() for i in range(300)} | {"big": 90_001.5, "none": 0.0}
    few = {"a": 6401.0, "b": 12_803.0, "c": 77.0}
    same = {f"s{i}": 40.0 for i in range(50)}
    for targets in (many, few, same, {"only": 10.0}):
        rows = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
        got = {r.quota_source: r.ends for r in mixing.block_quotas(rows, shards).collect()}
        assert set(got) == {s for s, t in targets.items() if t}
        seats = int(sum(targets.values()) / mixing.BLOCK + 0.5)
        for shard in range(shards):
            want = _highest_quotients({s: t for s, t in targets.items() if t}, seats * (shard + 1) // shards)
            assert {s: ends[shard] for s, ends in got.items()} == want


def test_rows_without_a_conversation_and_names_with_line_breaks(spark):
    # Turns made up for this test.
    turns = [(None, 0, "ann", "hi")] * 2 + [(1, 0, "bob\nforged", "one"), (1, 1, "cy", "two")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    alone = [r for r in rows if r.conv_id is None]
    assert [(r.speaker, r.n_turns, r.text) for r in alone] == [("ann", 1, "<|im_start|>assistant\nhi<|im_end|>\n")] * 2
    seen = next(r.text for r in rows if r.speaker == "cy")
    assert seen.startswith("<|im_start|>user name=bob forged\none<|im_end|>")
    assert len(rows) == 4
