"""runnel: PySpark analytics for click sessions, text token counts, nested
JSON date records and ordered-sequence / interval questions.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's built-in expressions, so Catalyst plans it and whole-stage codegen
runs it.  Jobs in :mod:`runnel.plans` bind the operators to landed tables.
"""

__version__ = "0.1.0"
