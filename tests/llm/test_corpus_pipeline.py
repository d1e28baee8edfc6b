"""Every stage of the pipeline does its work on what the one before it kept."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import jobs, secret_scan, simhash
from tallyhouse.plans.store import materialize

from tests.helpers import data_dir


def test_stages_follow_each_other(spark, workdir):
    d = data_dir("sf0.001")
    given = jobs.read(spark, d, "documents")
    # Made up for the test: a copy, a credential, and a text of symbols.
    prose = given.where("n_chars > 600").orderBy("doc_id").first()
    extra = [(10**6, prose.text, prose.lang, prose.source, len(prose.text)),
             (10**6 + 1, f"{prose.text[:500]} password=abcdefgh123", prose.lang, prose.source, 521),
             (10**6 + 2, "#$%| <&> " * 80, prose.lang, prose.source, 720)]
    given.unionByName(spark.createDataFrame(extra, given.schema)).write.parquet(f"{workdir}/documents.parquet")
    jobs.read(spark, d, "labels").write.parquet(f"{workdir}/labels.parquet")

    docs, kept = jobs.read(spark, workdir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, workdir), "test")
        kept.append(docs)
    good, distinct, clean, mixed, packed = kept
    assert all(x.columns == given.columns for x in kept[:-1])

    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert 10**6 + 2 not in ids(good) and ids(good) > ids(distinct)
    groups = defaultdict(set)
    for r in simhash.near_duplicates(good).collect():
        groups[r.component_id].add(r.doc_id)
    assert ids(distinct) == set(groups) and {prose.doc_id, 10**6} <= groups[prose.doc_id]
    assert ids(clean) == ids(distinct)
    assert secret_scan.scan_secrets(distinct).where(F.size("secrets") > 0).count()
    assert not secret_scan.scan_secrets(clean).where("exists(secrets, s -> s.kind in ('access', 'hex'))").count()

    words = lambda df: {r.source: r.n for r in df.groupBy("source").agg(
        F.sum(F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))).alias("n")).collect()}
    before, after = words(clean), words(mixed)
    assert abs(sum(after.values()) - 1.5 * sum(before.values())) <= len(before)
    assert all(after[s] <= 2 * before[s] for s in after)

    encode = Tokenizer.from_file(jobs.word_tokenizer()).encode
    want = Counter((r.doc_id, len(encode(r.text, add_special_tokens=False).ids) + 1)
                   for r in mixed.select("doc_id", "text").collect())
    pieces = packed.collect()
    assert sum(r.length for r in pieces) == sum(n * k for (_, n), k in want.items())
    room = np.bincount(np.unique([r.sequence_id for r in pieces], return_inverse=True)[1], [r.length for r in pieces])
    assert room.max() <= 2048

    whole = corpus_pipeline.run(spark, workdir)
    content = lambda df: Counter(map(tuple, df.select("doc_id", "piece", "length", "ids_crc32").collect()))
    assert content(whole) == content(packed)
