"""Fixtures for the corpus tests."""

import io
import pickle
import random

import pytest
from pyspark.serializers import CloudPickleSerializer

LETTERS = "abcdefgilmnoprstu"


class IsolatedExecutor(pickle.Unpickler):
    """Unpickler that simulates an executor without this library installed."""

    def find_class(self, module, name):
        assert not module.startswith("martwright"), f"a task imports {module}.{name}"
        return int if module.endswith("broadcast") else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        payload = original_dumps(serializer, task)
        IsolatedExecutor(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.fixture
def prose():
    """Return a function that generates a given number of random words from a fixed seed."""
    rng = random.Random(11)

    def generate_words(count):
        return [
            "".join(rng.choices(LETTERS, k=rng.randint(3, 6))) for _ in range(count)
        ]

    return generate_words


@pytest.fixture
def documents(table):
    """Build documents from ids and texts, with extra columns named like the operators' own."""

    def create_documents(*rows):
        colliding_names = [
            "node",
            "hash",
            "row",
            "count",
            "kept",
            "weight",
            "label",
            "version",
            "a.b",
        ]
        extra_columns = [f"'extra' AS `{name}`" for name in colliding_names]
        return table("doc_id long, text string", *rows).selectExpr(*extra_columns, "*")

    return create_documents
