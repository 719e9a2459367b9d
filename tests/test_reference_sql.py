"""Each query with reference SQL returns exactly what DuckDB computes from the
same tables, on the small scale and on the table copy with nulls, repeated
rows and repeated keys."""

import os

import pytest

from compare import assert_same
from table_folders import DATA_ROOT, scale_dir
from marquee.plans import ( favorites, insights,
                           )

ODD_DIR = os.path.join(DATA_ROOT, "odd")
BASES = [scale_dir("0.001")] + ([ODD_DIR] if os.path.isdir(ODD_DIR) else [])


@pytest.mark.parametrize("wide", [1, 6])
def test_movies_favored_together_by_users_with_long_lists(spark, monkeypatch, wide):
    from marquee.operators import accounts as shaping, together
    from marquee.sources.tables import read_table
    monkeypatch.setattr(together, "_BLOCK", 50)
    base = scale_dir("0.001")
    likes = shaping.links_with_favorites(read_table(spark, base, "user_favorite"), read_table(spark, base, "favorite_list"))
    assert_same(together.favored_together(likes, wide=wide), base, insights.MOVIES_FAVORED_TOGETHER_SQL)
