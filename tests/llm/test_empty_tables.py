"""Empty tables give empty results."""

from pyspark.sql import functions as F
from rows import documents

from runnel.llm import decontamination, embedding_duplicates, language_id, maxent, near_duplicates, packing, page_text, secret_scan, token_files, warc


def test_documents(spark, tmp_path):
    docs = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = str(tmp_path / "ids")
    token_files.write_files(docs, path, token_files.tokenizer_file())
    results = [
        language_id.drop_unidentified(docs), near_duplicates.drop_duplicates(docs), decontamination.drop_contaminated(docs, benchmark),
        decontamination.contamination(docs, benchmark, str(tmp_path / "index")), secret_scan.redact_secrets(docs), maxent.score_documents(docs, F.lit(False)),
        packing.pack(docs, packing.tokenizer_file()), token_files.read_files(spark, path, token_files.tokenizer_file()),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pages_and_vectors(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "2020-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
    assert page_text.extract(pages, page_text.learn(pages)).count() == 0
    assert embedding_duplicates.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
