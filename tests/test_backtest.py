import math
import random

from quadrant.operators.backtest import errors, predict_points


def _prediction(known, user, movie):
    """The weighted mean by its definition."""
    def avg(m):
        values = [r for _, n, r in known if n == m]
        return sum(values) / len(values) if values else None
    mine = [(m, r) for u, m, r in known if u == user]
    if avg(movie) is None or not mine:
        return None
    similar = [1 - abs(avg(m) - avg(movie)) / 5 for m, _ in mine]
    return sum(s * r for s, (_, r) in zip(similar, mine)) / sum(similar) if sum(similar) else None


def test_predictions_and_errors_equal_the_definition(spark):
    rng = random.Random(2)
    pairs = rng.sample([(u, m) for u in range(12) for m in range(40)], 260)
    ratings = [(u, m, rng.randrange(11) / 2) for u, m in pairs]
    known, asked = ratings[:180], ratings[180:] + [(99, 3, 4.0), (1, 999, 2.0)]
    # the only rated movie of user 50 averages 0, movie 801 averages 5: not similar at all
    known += [(50, 800, 0.0), (51, 801, 5.0)]
    asked += [(50, 801, 5.0)]
    schema = "userid long, movieid long, rating double"
    found = predict_points(spark.createDataFrame(known, schema), spark.createDataFrame(asked, schema))
    got = {(r.userid, r.movieid): r.prediction for r in found.collect()}
    want = {(u, m): _prediction(known, u, m) for u, m, _ in asked}
    assert got.keys() == want.keys() and len(asked) == found.count()
    assert all(want[k] is None and v is None or math.isclose(v, want[k], abs_tol=1e-9) for k, v in got.items())
    off = [want[u, m] - r for u, m, r in asked if want[u, m] is not None]
    row = errors(found).first()
    assert (row.test_ratings, row.predicted) == (len(asked), len(off))
    assert math.isclose(row.mae, sum(map(abs, off)) / len(off)) and math.isclose(row.rmse, math.sqrt(sum(x * x for x in off) / len(off)))
    assert tuple(errors(found.where("false")).first()) == (0, 0, None, None)
