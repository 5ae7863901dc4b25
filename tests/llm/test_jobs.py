"""The jobs over stored tables: which rows they learn from and return, and what their digests stand for."""

import hashlib
import zlib

from tokenizers import Tokenizer

import corpus_pipeline
from seqlens.llm import jobs
from seqlens.sources.tables import read_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoded_documents_match_the_library(spark, small_dir):
    library = Tokenizer.from_file(jobs.tokenizer_path())
    library.no_truncation()
    library.no_padding()
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}
    rows = jobs.encode_documents(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))


def test_every_document_is_scored_and_folds_are_marked(spark, small_dir):
    ids = sorted(r.doc_id for r in read_table(spark, small_dir, "documents").collect())
    for job, folds, held_out in ((jobs.score_toxicity, 4, 2), (jobs.score_quality, 5, 0)):
        rows = job(spark, small_dir).collect()
        assert sorted(r.doc_id for r in rows) == ids
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_every_twentieth_vector_is_searched(spark, small_dir):
    ids = [r.vec_id for r in read_table(spark, small_dir, "embeddings").select("vec_id").collect()]
    rows = jobs.search_embeddings(spark, small_dir).collect()
    assert sorted((r.query_id, r.rank) for r in rows) == sorted((i, k) for i in ids if i % 20 == 0 for k in range(1, 21))
    assert all(r.query_id != r.vec_id for r in rows)


def test_the_pipeline_keeps_what_no_stage_rejects(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    toxic = {r.doc_id for r in jobs.score_toxicity(spark, small_dir).where("predicted = 1").collect()}
    final = corpus_pipeline.run(spark, small_dir).collect()
    kept = {r.doc_id for r in final}
    assert len(kept) == len(final) > 0 and kept <= {r.doc_id for r in docs.collect()} - toxic
    assert all(r.n_tokens == len(r.token_ids) for r in final)
