from riskledger.llm.warc_fixity import compare_trees, write_tree

SCHEMA = "archive string, offset long, record binary, digest string"


def test_damage_is_located(spark, tmp_path):
    rows = [(a, 700 * i + 5_000_000_000 * (i % 2), f"{a} record {i}".encode(), "made up") for a in "abc" for i in range(900)]
    rows += [rows[5], ("b", 1, None, None), (None, 1, b"x", None), ("b", None, b"x", None)]
    other = [*rows]
    other[10] = (*rows[10][:2], b"flipped", "made up")
    lost, added = other.pop(2000), ("a", 123, b"new", "made up")
    other.append(added)
    other.append(("d", 0, b"whole archive", None))
    for name, some in (("left", rows), ("right", other[::-1]), ("none", [])):
        write_tree(spark.createDataFrame(some, SCHEMA), f"{tmp_path}/{name}")
    found = lambda a, b: sorted(map(tuple, compare_trees(spark, f"{tmp_path}/{a}", f"{tmp_path}/{b}").collect()))
    assert found("left", "right") == sorted([("a", rows[10][1], "changed"), (*lost[:2], "missing_right"),
                                             ("a", 123, "missing_left"), ("d", 0, "missing_left")])
    assert found("left", "left") == found("none", "none") == []
    assert len(found("left", "none")) == 2701
