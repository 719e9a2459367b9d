"""The whole request-log replay against a model that applies one request at a
time to Python dictionaries, on the small tables and on the odd copy."""

import json
import os

import pandas as pd
import pytest

from table_folders import DATA_ROOT, scale_dir
from marquee.plans import replay
from marquee.sources.tables import read_table

ODD_DIR = os.path.join(DATA_ROOT, "odd")
BASES = [scale_dir("0.001")] + ([ODD_DIR] if os.path.isdir(ODD_DIR) else [])


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_answers_show_the_list_as_it_was(spark):
    # Made-up accounts and favorites; only ann is shown by an answer.
    accounts = spark.createDataFrame([(1, 'A"', None, "ann]}", "a@x", 2), (2, "C", "D", "bob", "b@x", 0)],
                                     "user_id long, first_name string, last_name string, username string, email string, role int")
    favorites = spark.createDataFrame([(i, f'T"{i}', f"tt{i}") for i in range(4)],
                                      "favorite_id long, movie_name string, api_id string")
    links = spark.createDataFrame([(1, 2, 7), (1, 0, -1), (1, 0, -1), (1, 3, 9), (2, 1, -1)],
                                  "user_id long, favorite_id long, created long")
    answers = spark.createDataFrame([(5, 1, -1), (8, 1, 8), (9, 1, 10)], "seq long, user_id long, until long")
    found = replay._with_documents(answers, accounts, links, favorites)
    lists = {}
    for r in found.collect():
        document = json.loads(r.body)
        lists[r.seq] = [f["favoriteId"] for f in document.pop("list")]
        assert document == {"id": 1, "firstName": 'A"', "lastName": None, "username": "ann]}", "failTime": 0,
                            "email": "a@x", "role": "BASIC_USER"}
    assert lists == {5: [], 8: [0, 0, 2], 9: [0, 0, 2, 3]}
