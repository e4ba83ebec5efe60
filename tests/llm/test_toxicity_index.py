"""What training for toxicity hands to the tasks."""

import pickle

from barsmith.llm import toxicity


def test_index_is_handed_on_compressed(spark):
    # made-up texts with made-up labels
    rows = [(i, f"word{i % 7} again and again you {'awful' if i % 3 == 0 else 'lovely'} reader number{i}", int(i % 3 == 0)) for i in range(200)]
    index = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert len(index.examples.labels) == 200
    assert len(index.packed) < 0.8 * len(pickle.dumps(index.examples))
