"""JSON feed documents round-trip to the flat landed tables."""

from __future__ import annotations

import json

from landed import write_landed

from pitchside.schemas import ELEMENT_TYPES, ELEMENTS, FIXTURES, TEAMS
from pitchside.sources.documents import read_fixture_documents, read_snapshot_documents
from pitchside.sources.landed import LandedTables


def rows_of(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_documents_round_trip(spark, scratch):
    landed = str(write_landed(spark, scratch / "documents-landed", snapshot_ids=(1, 2)))
    tables = LandedTables(spark, landed)
    elements = tables.elements.dropDuplicates(["snapshot_id", "id"])
    docs = scratch / "documents"
    docs.mkdir()
    for sid in (1, 2):
        players = [r.asDict() for r in elements.where(f"snapshot_id = {sid}").orderBy("src_pos").collect()]
        # A document's array position becomes src_pos, so positions read back are 0..n-1.
        doc = {
            "snapshot_id": sid,
            "elements": [{k: v for k, v in p.items() if k not in ("snapshot_id", "src_pos")} for p in players],
            "element_types": [r.asDict() for r in tables.element_types.collect()],
            "teams": [{k: v for k, v in r.asDict().items() if k != "snapshot_id"}
                      for r in tables.teams.where(f"snapshot_id = {sid}").collect()],
        }
        (docs / f"snap-{sid}.json").write_text(json.dumps(doc, default=str))
        fixtures = [{k: v for k, v in r.asDict().items() if k != "snapshot_id"}
                    for r in tables.fixtures.where(f"snapshot_id = {sid}").collect()]
        (docs / f"fixtures-{sid}.json").write_text(json.dumps(fixtures))

    read = read_snapshot_documents(spark, str(docs / "snap-*.json"))
    expected_elements = spark.createDataFrame(
        [tuple({**r.asDict(), "src_pos": i}[f] for f in ELEMENTS.fieldNames())
         for sid in (1, 2)
         for i, r in enumerate(elements.where(f"snapshot_id = {sid}").orderBy("src_pos").collect())],
        ELEMENTS,
    )
    assert rows_of(read["elements"], ELEMENTS.fieldNames()) == rows_of(expected_elements, ELEMENTS.fieldNames())
    assert rows_of(read["teams"], TEAMS.fieldNames()) == rows_of(tables.teams, TEAMS.fieldNames())
    assert rows_of(read["element_types"], ELEMENT_TYPES.fieldNames()) == rows_of(
        tables.element_types, ELEMENT_TYPES.fieldNames()
    )
    fixtures = read_fixture_documents(spark, str(docs / "fixtures-*.json"), r"fixtures-(\d+)\.json$")
    assert rows_of(fixtures, FIXTURES.fieldNames()) == rows_of(tables.fixtures, FIXTURES.fieldNames())
