"""Streaming jobs: restarts, re-deliveries and arrival order must not change the final tables."""

import pyarrow.compute as pc
import pyarrow.parquet as pq

from oracle import compare, run_sql
from query_keys import KEYS
from seqlens.plans import scores
from seqlens.sources.tables import read_table
from seqlens.streaming import scores as ss
from seqlens.streaming.tables import stream_files


def land(table, folder, order_col, parts=3, redeliver=True, reverse=False):
    """Write ``table`` as arrival-ordered part files; optionally a re-delivered copy of one part."""
    t = table.sort_by(order_col)
    n = t.num_rows
    cuts = [i * n // parts for i in range(parts + 1)]
    chunks = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    if redeliver:
        chunks.append(chunks[1])
    folder.mkdir(parents=True, exist_ok=True)
    return chunks


def write_part(chunks, folder, i):
    pq.write_table(chunks[i], str(folder / f"part-{i:03d}.parquet"))


def test_score_stream_confusion_with_later_scores(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/score_log.parquet")
    table = table.filter(pc.is_valid(table["scored_at"]))
    landing = tmp_path / "landing"
    chunks = land(table, landing, "scored_at")
    schema = spark.read.parquet(f"{odd_dir}/score_log.parquet").schema
    root = str(tmp_path / "scores")
    write_part(chunks, landing, 0)
    ss.run_score_confusion(spark, stream_files(spark, str(landing), "*.parquet", schema, 1), root)
    for i in range(1, len(chunks)):
        write_part(chunks, landing, i)
    job = ss.run_score_confusion(spark, stream_files(spark, str(landing), "*.parquet", schema, 1), root)
    assert not compare(job.confusion.read(), run_sql(odd_dir, scores.CONFUSION_MATRIX_SQL), KEYS["confusion_matrix"])
