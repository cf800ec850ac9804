"""staffline: workforce history on Spark.

Loads an employee roster and daily HR event files, validates them, keeps a
Type 2 slowly changing employee dimension (batch, incremental or streaming)
and answers point-in-time workforce questions with DataFrame operators.
"""

__version__ = "0.1.0"
