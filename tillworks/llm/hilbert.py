"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve is encoded as a small state machine (Hamilton and Rau-Chaplin, "Compact Hilbert Indices",
2008). At each level it reads one bit of every coordinate, emits one digit of the index, and
transitions to the next orientation.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, getbit, lit, sequence, struct

from tillworks.llm.columns import int_array_literal, let

MAX_DIMENSIONS = 6


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a table mapping `state * num_corners + corner` to `next_state * num_corners + digit`.

    A state encodes the axis along which the curve crosses a hypercube, and its entry corner.
    """
    num_corners = 1 << dimensions
    transitions = [0] * (dimensions * num_corners * num_corners)

    def rotate_left(corner: int, axis: int) -> int:
        return (corner << axis + 1 | corner >> dimensions - axis - 1) % num_corners

    for axis, entry, digit in product(
        range(dimensions), range(num_corners), range(num_corners)
    ):
        subcube_entry = _gray_code((digit - 1) // 2 * 2) if digit else 0
        odd_digit = digit - 1 | 1 if digit else 0
        subcube_axis = (odd_digit ^ odd_digit + 1).bit_length() - 1
        next_axis = (axis + subcube_axis + 1) % dimensions
        next_state = next_axis * num_corners + (
            entry ^ rotate_left(subcube_entry, axis)
        )
        corner = entry ^ rotate_left(_gray_code(digit), axis)
        transitions[(axis * num_corners + entry) * num_corners + corner] = (
            next_state * num_corners + digit
        )
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at `coordinates`, each from 0 to 2 ** `bits` - 1."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= dimensions * bits <= 62:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 62 bits"
        )
    num_corners = 1 << dimensions

    def encode_cell(transitions: Column, cell: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner_bits = (
                getbit(cell[axis], level) * (1 << axis) for axis in range(dimensions)
            )
            transition = transitions[acc["state"] + reduce(add, corner_bits)]
            digit = transition % num_corners
            return struct(
                (transition - digit).alias("state"),
                (acc["index"] * num_corners + digit).alias("index"),
            )

        initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
        return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
            "index"
        ]

    table = int_array_literal(_build_transition_table(dimensions))
    return let(
        table,
        lambda transitions: let(array(*coordinates), partial(encode_cell, transitions)),
    )
