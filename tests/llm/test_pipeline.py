from collections import defaultdict

import corpus_pipeline
from tests.llm.test_near_copies import components, fingerprint


def test_near_copies_leave_one_document_each(spark, docs, rows):
    alone = (None, "made up for this test, without an id and unlike any other text", *[None] * 7)
    rows = [*rows, alone, alone]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, docs.schema), "")
    assert kept.schema == docs.schema
    groups = defaultdict(list)
    for group, row in zip(components([fingerprint(r[1]) for r in rows], range(len(rows))), rows, strict=True):
        groups[group].append(row)
    firsts = [min((r[0] for r in group if r[0] is not None), default=None) for group in groups.values()]
    found = [tuple(r) for r in kept.collect()]
    assert sorted((r[0] for r in found), key=repr) == sorted(firsts, key=repr)
    assert all(sum(r in found for r in set(group)) == 1 for group in groups.values())


def test_all_stages_pass_documents_on(spark, docs, no_docs, scratch_dir):
    for name, table in (("some", docs), ("none", no_docs)):
        folder = f"{scratch_dir}/{name}"
        table.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(0, 1), (3, 0)], "doc_id int, quality int").write.parquet(f"{folder}/labels.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert (packed.count() > 0) == (name == "some")
        assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns)
