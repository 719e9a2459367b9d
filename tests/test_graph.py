from marquee.operators import graph


def test_only_shared_favorites_take_part_in_the_rounds(spark, monkeypatch):
    kept = []

    def keep(df):
        kept.append(df.collect())
        return spark.createDataFrame(kept[-1], df.schema)

    monkeypatch.setattr(graph, "cut_lineage", keep)
    links = spark.createDataFrame([(5, 1), (3, 1), (3, 2), (4, 2), (4, 2), (4, 9), (7, 8), (7, 8), (6, 7)],
                                  "user_id long, favorite_id long")
    found = sorted(map(tuple, graph.user_components(links).collect()))
    assert found == [(3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1), (7, 7, 1)]
    assert {r.favorite_id for r in kept[0]} == {1, 2}
