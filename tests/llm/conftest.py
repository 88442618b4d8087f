import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def no_documents(spark):
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame([], schema).limit(0)
