"""Keeping generated code small enough for the JIT compiler."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stage_boundary(col: Column) -> Column:
    """``col`` unchanged, through an expression that whole-stage codegen leaves out.

    Whole-stage code generation fuses chained projections into one method.
    When many wide expressions are chained (a record of several fields, or
    number formatting with many candidates) that method grows past the size
    the JIT compiler accepts (8000 bytecodes by default) and runs
    interpreted.  A projection holding a higher-order function is evaluated
    outside the generated stage, with its expressions compiled into small
    methods, so passing one column through here splits the chain.
    """
    return F.transform(F.array(col), lambda v: v)[0]
