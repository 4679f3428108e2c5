import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import make_documents_df
from tidemill.llm import cli


@pytest.fixture
def corpus_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    make_documents_df(spark, [(1, "One short text"), (2, None)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_prints_result_to_stdout(corpus_dir, capsys):
    cli.main(["packed_pieces", corpus_dir])
    assert capsys.readouterr().out.count("ids_crc32") == 2


def test_writes_output_and_fails_if_path_exists(
    spark, corpus_dir, bpe_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    args = [
        "packed_pieces",
        corpus_dir,
        "--output",
        f"{corpus_dir}/out",
        "--tokenizer-dir",
        str(bpe_path.parent),
    ]
    cli.main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(args)
    assert spark.read.parquet(f"{corpus_dir}/out").count() == 2
