import math
import random
import struct

from fhirloom.functions.numbers import shortest_text


def digits(text: str) -> int:
    return len(text.lower().split("e")[0].replace(".", "").strip("-0")) or 1


def test_doubles_have_the_fewest_digits_that_read_back(spark):
    pick = random.Random(11)
    values = [2e23, 8.41e21, 1e23, 2.0**-44, 5e-324, 1.5e-323, 2.2250738585072014e-308, 0.1 + 0.2, 2e-3, 1e7, 123.0, 0.0, -0.0, 1.7976931348623157e308]
    values += [struct.unpack("d", pick.randbytes(8))[0] for _ in range(4000)]
    values += [pick.randrange(1, 10**pick.randrange(1, 18)) * 10.0 ** pick.randrange(-25, 25) for _ in range(8000)]
    values += [round(pick.uniform(0.001, 1e7), pick.randrange(16)) for _ in range(4000)]
    values = [s * v for v in values if math.isfinite(v) for s in (1, -1)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for r in frame.select("v", shortest_text(frame.v).alias("t"), frame.v.cast("string").alias("usual")).collect():
        assert float(r.t) == r.v and digits(r.t) == digits(repr(r.v)), (r.v, r.t)
        assert ("E" in r.t) == ("E" in r.usual)
        if digits(r.usual) == digits(r.t) <= 15 and abs(r.v) > 1e-300:
            assert r.t == r.usual


def test_numbers_without_digits(spark):
    frame = spark.createDataFrame([(math.inf,), (-math.inf,), (math.nan,), (None,)], "v double")
    assert [r.t for r in frame.select(shortest_text(frame.v).alias("t")).collect()] == ["Infinity", "-Infinity", "NaN", None]
