import zlib
from collections import defaultdict

import numpy as np
from tillsight.llm.sharding import STEP, assign_shards, jump_hash, write_shards


def jump_by_hand(key: int, n: int) -> int:
    shard, jump = -1, 0
    while jump < n:
        shard = jump
        key = (key * STEP + 1) % 2**64
        jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_scalar_loop_and_moves_keys_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    before = jump_hash(keys, 8)
    assert before.tolist() == [jump_by_hand(int(k), 8) for k in keys]
    after = jump_hash(keys, 9)
    assert set(after[after != before]) == {8}
    assert abs((after == 8).mean() - 1 / 9) < 0.02


def test_every_document_is_placed_with_gapless_slots(docs, texts):
    rows = assign_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_rows_and_null_ids_take_slots_of_their_own(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = assign_shards(df, 3).collect()
    assert len(rows) == len({(r.shard, r.slot) for r in rows}) == 4


def test_empty_table(no_docs):
    assert assign_shards(no_docs, 8).count() == 0


def test_written_shards_hold_all_rows_and_columns(spark, docs, tmp_path):
    write_shards(docs, 4, str(tmp_path / "shards"), files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == docs.count() and set(docs.columns) < set(back.columns)
