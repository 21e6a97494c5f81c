"""DataFrame -> DataFrame operators: mart builders, checks and reports.

Operators declare plans and leave writing and collecting to the caller.
The exceptions run Spark jobs on purpose: iterative operators (reporting
chains) and operators that checkpoint a small intermediate result read by
several branches, so that a large input is scanned once.
"""
