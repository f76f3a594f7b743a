"""DataFrame -> DataFrame building blocks of the planning jobs.

Operators never collect data to the driver and never read the clock; only the
sinks in ``shipplan.sources`` start jobs.
"""
