import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.training_set import write_training_set
from tests.llm.made_up import document_rows, write_corpus
from tests.support import collect_sorted_tuples


def test_failed_run_resumes_and_token_ids_decode_to_retained_texts(
    spark, tmp_path, tokenizer_folder
):
    folder = write_corpus(
        tmp_path, documents=document_rows(["drop me", "one two", None, "grün"])
    )
    output, calls = str(tmp_path / "output"), []

    def drop_first(spark, docs, folder):
        calls.append("drop")
        return docs.filter("doc_id > 0")

    def fail_once_then_uppercase(spark, docs, folder):
        calls.append("shout")
        if calls.count("shout") == 1:
            raise ConnectionError("lost for the test")
        return docs.withColumn("text", F.upper("text"))

    stages = [("drop", drop_first), ("shout", fail_once_then_uppercase)]
    with pytest.raises(ConnectionError):
        write_training_set(spark, folder, stages, output)
    result = write_training_set(spark, folder, stages, output)
    rerun_result = write_training_set(spark, folder, stages, output)

    assert calls == ["drop", "shout", "shout"]
    assert rerun_result.sequences.inputFiles() == result.sequences.inputFiles()
    assert collect_sorted_tuples(result.documents, "text") == [
        (None,),
        ("GRÜN",),
        ("ONE TWO",),
    ]
    assert [tuple(size.values()) for size in result.sizes.values()] == [
        (4, 19),
        (3, 12),
        (3, 12),
    ]
    (sequence,) = result.sequences.collect()
    token_ids_by_doc = np.split(
        np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/byte_bpe_50k.json")
    texts = [tokenizer.decode(ids[:-1].tolist()) for ids in token_ids_by_doc]
    assert dict(zip(sequence.doc_ids, texts)) == {1: "ONE TWO", 2: "", 3: "GRÜN"}


def test_empty_corpus_writes_empty_tables_and_rerun_with_different_stages_fails(
    spark, tmp_path, tokenizer_folder
):
    folder = write_corpus(tmp_path)
    output = str(tmp_path / "output")
    result = write_training_set(spark, folder, [], output)
    assert result.sequences.isEmpty()
    assert result.sizes == {"input": {"n_documents": 0, "n_bytes": 0}}
    with pytest.raises(ValueError, match="holds another run"):
        write_training_set(
            spark, folder, [("same", lambda spark, docs, folder: docs)], output
        )
