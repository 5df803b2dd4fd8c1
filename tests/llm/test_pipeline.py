import corpus_pipeline
from gridcast.llm.corpus import read_table
from tests.llm.made_up import TextGenerator, document_rows, write_corpus
from tests.support import collect_sorted_tuples


def test_each_stage_removes_expected_content(
    spark, tmp_path, tokenizer_folder, monkeypatch
):
    generator = TextGenerator()
    clean_texts = [generator.prose(150) for _ in range(100)]
    # Synthetic low-quality texts: too short, repetitive, a list, and prose corrupted with a marker.
    list_text = " | ".join(f"Item{i}" for i in range(300))
    rule_violations = ["Too short.", None, "buy now " * 50, list_text]
    corrupted_texts = [
        generator.prose(150).replace("ol", "o%l").replace("er", "e%r")
        for _ in range(30)
    ]
    duplicates = [clean_texts[0], " ".join(generator.edited(clean_texts[1].split(), 1))]
    unique_prefix = generator.prose(100)
    text_with_quote = (
        f"{unique_prefix} quoting: {' '.join(clean_texts[2].split()[10:80])}"
    )
    rows = document_rows(
        [*clean_texts, *rule_violations, *corrupted_texts, *duplicates, text_with_quote]
    )
    labels = [(doc_id, 1, 0) for doc_id in range(60)] + [
        (doc_id, 0, 0) for doc_id in range(100, 124)
    ]
    folder = write_corpus(tmp_path, documents=rows, labels=labels)

    stage_inputs = []

    def capture_input(stage):
        return lambda *args: stage_inputs.append(
            collect_sorted_tuples(args[1])
        ) or stage(*args)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    manifest_df = corpus_pipeline.run(spark, folder)

    assert stage_inputs[0] == collect_sorted_tuples(
        read_table(spark, folder, "documents")
    )
    assert stage_inputs[1] == rows[:100] + rows[104:]
    assert stage_inputs[2] == rows[:100] + rows[134:]
    assert stage_inputs[3] == rows[:100] + rows[136:]
    deduplicated_text = f"{unique_prefix} quoting: "
    assert stage_inputs[4] == [
        *rows[:100],
        (136, deduplicated_text, "north", "site", len(deduplicated_text)),
    ]
    assert collect_sorted_tuples(manifest_df, "doc_id") == [
        (row[0],) for row in stage_inputs[4]
    ]
