"""Tests for models with their production hyperparameters."""

import random
from dataclasses import astuple
from itertools import permutations, product

from cabinwise.domain import CABIN_CLASSES, MODEL_NAMES
from cabinwise.learning.families import FAMILIES
from tests import bookings


def make_fixed_fare_bookings(n_trips):
    """Generate bookings whose fare is determined by route, agency and class; fare ranges overlap."""
    rng = random.Random(11)
    fares = []
    for origin, destination in permutations("abcdefgh", 2):
        distance = rng.uniform(170, 940)
        base_fare = rng.uniform(200, 500)
        for agency, (tier, cabin) in product("xyz", enumerate(CABIN_CLASSES)):
            price = (base_fare + distance / 2) * 1.3**tier * rng.uniform(0.93, 1.07)
            route = {"origin": origin, "destination": destination, "distance": distance}
            fares.append(
                route
                | {"agency": agency, "flight_type": cabin, "price": round(price, 2)}
            )
    weights = [1.5 if fare["flight_type"] == "firstClass" else 1 for fare in fares]
    flights = [
        bookings.make_flight_leg(code, code, user_code=rng.randrange(45), **fare)
        for code, fare in enumerate(rng.choices(fares, weights, k=n_trips))
    ]
    users = [
        (code, rng.choice("pq"), "someone", "none", 21 + code) for code in range(45)
    ]
    return {"users": users, "flights": flights}


def test_hyperparameter_grids_are_sorted_without_duplicates():
    assert tuple(FAMILIES) == MODEL_NAMES
    grids = [list(map(astuple, family.grid)) for family in FAMILIES.values()]
    assert list(map(len, grids)) == [4, 12, 18]
    assert all(grid == sorted(set(grid)) for grid in grids)
