import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.files import Folder
from tallyhouse.scratch import materialize, get_checkpoint_dir
from tests.llm.texts import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


def test_each_stage_removes_its_injected_bad_records(spark, data_root):
    data_dir = data_root / "sf0.001"
    sample = pq.read_table(data_dir / "documents.parquet")
    original = max(sample.to_pylist(), key=lambda row: len(set(row["text"].split())))
    # Synthetic bad records: null text, non-Latin text, and copies with different whitespace or an extra word.
    non_english = {-1: None, -2: generate_text(0, 80, "жзиклм")}
    duplicates = {
        10**6: original["text"].replace("\n", " "),
        10**6 + 1: original["text"] + " the",
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in (non_english | duplicates).items()
    ]
    input_table = pa.concat_tables(
        [sample, pa.Table.from_pylist([*injected_rows, original], sample.schema)]
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(input_table), "kept score domain tokens length"
    )
    columns = docs_df.columns
    dropped_ids = {}
    input_ids = set(input_table["doc_id"].to_pylist())

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
        output_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        dropped_ids[name], input_ids = input_ids - output_ids, output_ids

    assert non_english.keys() <= dropped_ids["language_id"]
    assert len(dropped_ids["language_id"]) <= len(non_english) + 0.02 * len(sample)
    assert 10**6 in dropped_ids["exact_dedup"]
    assert 10**6 + 1 in dropped_ids["near_dedup"]
    assert 0 < len(dropped_ids["source_mixing"]) < 0.3 * len(sample)
    assert not dropped_ids["sequence_packing"]


def test_only_current_stage_input_checkpoint_remains_on_disk(
    spark, data_root, monkeypatch
):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.sizes("tallyhouse/scratch"))
    checkpoint_counts = []

    def count_new_checkpoints():
        return len(
            set(checkpoint_dir.sizes("tallyhouse/scratch")) - existing_checkpoints
        )

    def stage(spark, docs_df, sf_dir):
        checkpoint_counts.append(count_new_checkpoints())
        return docs_df.withColumn("doc_id", docs_df.doc_id + 1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("renumber", stage)] * 4)
    data_dir = data_root / "sf0.001"
    results = corpus_pipeline.run(spark, str(data_dir)).select("doc_id").collect()
    input_ids = pq.read_table(data_dir / "documents.parquet")["doc_id"].to_pylist()
    assert sorted(row.doc_id - 4 for row in results) == sorted(input_ids)
    assert [*checkpoint_counts, count_new_checkpoints()] == [0, 1, 1, 1, 1]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
