"""Models on small tables built here."""

from campuslake.ml.models import peer_clusters, peer_rows


def test_every_institution_gets_one_cluster_from_its_latest_values(spark):
    institutions = spark.createDataFrame([(i,) for i in range(1, 9)], "unitid int")
    financial = spark.createDataFrame(
        [(i, y, 1000 * i + y, 0.1 if y == 2019 else None) for i in range(1, 8) for y in (2019, 2020)],
        "unitid int, year int, tuitionfee_in int, cdr3 float")
    admissions = spark.createDataFrame([(i, 2020, i / 10) for i in range(1, 4)], "unitid int, year int, adm_rate double")
    completion = spark.createDataFrame([(i, 2020, i / 9) for i in range(1, 8)], "unitid int, year int, c150_4 double")
    rows = peer_clusters(peer_rows(institutions, [financial, admissions, completion]), k=2).collect()
    found = {r.unitid: r for r in rows}
    assert len(rows) == 8 and sorted(found) == list(range(1, 9))
    assert found[2].tuitionfee_in == 4020 and abs(found[2].cdr3 - 0.1) < 1e-6 and found[2].missing == []
    assert found[5].missing == ["adm_rate"] and found[5].adm_rate is None
    assert len(found[8].missing) == 4 and found[8].cluster in (0, 1) and found[8].distance >= 0
