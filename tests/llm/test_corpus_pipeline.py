import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import to_row_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    stored_rows,
)
from tidemill.runtime import materialize

CLEAN, JUNK, COPY, NEAR_COPY, LEAK, SECRET = range(5_000, 5_006)


def test_each_stage_handles_injected_documents(
    spark, sample_dir, tmp_path, monkeypatch, plain_ids
):
    # The injected documents and the secret token are synthetic.
    injected = {
        CLEAN: prose("clean", 1_500),
        JUNK: prose("junk").upper().replace(" ", "!! "),
        COPY: prose("clean", 1_500),
        NEAR_COPY: prose("clean", 1_500) + " Fin.",
        LEAK: f"{prose('leak')} {stored_rows(sample_dir, 'benchmark', 'text')[0][0]}",
        SECRET: prose("secret", 200) + ' token = "0123456789abcdef0123" ends.',
    }
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), *EDGE_CASE_DOCUMENTS]
    ]
    corpus = pa.concat_tables([sample, pa.Table.from_pylist(extra_rows, sample.schema)])
    for name in CONFLICTING_COLUMN_NAMES:
        corpus = corpus.append_column(name, [["other"] * len(corpus)])
    pq.write_table(corpus, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    stage_dfs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: stage_dfs.setdefault(name, materialize(df)),
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    *doc_dfs, _ = stage_dfs.values()
    assert all(df.columns == corpus.column_names for df in doc_dfs)
    ids_by_stage = [
        sorted(
            row.doc_id
            for row in df.select("doc_id").collect()
            if row.doc_id in injected
        )
        for df in doc_dfs
    ]
    assert ids_by_stage == [
        [CLEAN, COPY, NEAR_COPY, LEAK, SECRET],
        [CLEAN, LEAK, SECRET],
        [CLEAN, SECRET],
        [CLEAN, SECRET],
    ]
    assert stage_dfs["near_dedup"].where("doc_id = 1008").count() == 1
    assert stage_dfs["secrets"].where("NOT n_chars <=> length(text)").isEmpty()
    assert pieces_df.where("piece = 0").count() == stage_dfs["decontamination"].count()
    ((packed,),) = to_row_tuples(
        pieces_df.where(pieces_df.doc_id == SECRET).select("token_ids")
    )
    assert np.frombuffer(packed, "<u4").tolist() == [
        *plain_ids(prose("secret", 200) + ' token = "[SECRET]" ends.'),
        0,
    ]


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs = make_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
    assert docs.count() == 0
