"""End-to-end tests for dry runs, reruns, failures, refreshes and reproducibility."""

from dataclasses import replace
from datetime import date

import pytest

from standin import FolderDatabase, Table, generate_table
from standin.functions import text
from standin.operators.profiling import learn_profile
from tests.schemas import make_catalog

PARENT_CHILD_CATALOG = make_catalog(parent={}, child={"up": "parent"}, other={})


@pytest.fixture
def target(spark, tmp_path):
    return FolderDatabase(spark, tmp_path / "target")


def get_field_by_table(manifest, field):
    return {table: entry[field] for table, entry in manifest["tables"].items()}


def counts(target):
    return {
        table: df.count() for table, df in target.read(PARENT_CHILD_CATALOG).items()
    }


@pytest.mark.parametrize("name", ["..", "../other", ""])
def test_rejects_empty_and_path_traversal_table_names(target, name):
    with pytest.raises(ValueError, match="folder's name"):
        target.table(name)
