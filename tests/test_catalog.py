from fhirloom.catalog import SOURCE_TABLES


def test_catalog_declares_every_check():
    counts = {
        "not_null": sum(len(s.not_null) for s in SOURCE_TABLES.values()),
        "unique": sum(1 for s in SOURCE_TABLES.values() if not s.is_link),
        "unique_combination": sum(1 for s in SOURCE_TABLES.values() if s.is_link),
        "accepted_values": sum(len(s.accepted) for s in SOURCE_TABLES.values()),
        "relationships": sum(len(s.foreign_keys) for s in SOURCE_TABLES.values()),
        "curie": sum(len(s.curie) for s in SOURCE_TABLES.values()),
        "uri": sum(len(s.uri) for s in SOURCE_TABLES.values()),
    }
    assert len(SOURCE_TABLES) == 68
    assert sum(counts.values()) == 372
    for spec in SOURCE_TABLES.values():
        for fk in spec.foreign_keys:
            assert fk.parent_table in SOURCE_TABLES, fk
            assert fk.parent_column in SOURCE_TABLES[fk.parent_table].columns, fk
