"""The whole way from documents to training sequences."""

from __future__ import annotations

import corpus_pipeline


def test_sequences_play_the_curriculum(spark, mid_dir):
    got = corpus_pipeline.run(spark, mid_dir).toPandas()
    placed = got.sort_values(["sequence_id", "offset"])
    lengths = placed.groupby("sequence_id").length
    assert (placed.offset == lengths.cumsum() - placed.length).all() and lengths.sum().max() <= 2048
    assert (got.ids.map(len) == got.length).all() and not got.duplicated(["place", "piece"]).any()

    sources = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "source").toPandas().set_index("doc_id").source
    source = got.doc_id.map(sources)
    names = sorted(source.dropna().unique(), key=lambda s: s.encode())
    weight = source.map({s: i % 3 + 1 for i, s in enumerate(names)})
    rank = got.place.rank(method="dense")
    means = (rank * got.length).groupby(weight).sum() / got.length.groupby(weight).sum()
    assert means[1] < means[2] < means[3]  # sources of weight 1 fade out over training, those of weight 3 fade in
