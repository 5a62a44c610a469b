from __future__ import annotations

import pytest

from tillroll.llm.storage import let_workers_import


@pytest.fixture(autouse=True)
def importable(spark):
    let_workers_import(spark)
