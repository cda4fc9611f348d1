"""Each job agrees with the DuckDB statement of what it returns."""

import pytest

from helpers import duck, duck_rows, spark_rows
from marquee.plans import (catalog_sql
                           )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_salted_name_join_matches_sql(spark, folder):
    """With a tiny threshold nearly every person is salted; the result must not change."""
    from marquee.operators import catalog as cat
    from marquee.plans.common import wide_catalog
    from marquee.sources.tables import load
    wide = wide_catalog(spark, folder).select("tconst", *cat.ROLES)
    out = cat.resolve_id_lists(wide, cat.dedupe_lookup(load(spark, folder, "name_basics")),
                               min_hot_rows=3, rows_per_bucket=2)
    cols, got = spark_rows(out)
    assert got == duck_rows(duck(folder), catalog_sql.RESOLVE_ID_LISTS_SQL, cols)
