import os
import sys

import pytest

# Python workers import the library by its path.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import SCHEMA, odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves, a null id and a repeated row."""
    rows = [(i, text, "xx" if i % 3 else None, 7, 7, "w", 7) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, prose(4, 60), None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
