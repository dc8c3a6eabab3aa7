"""The batch jobs and queries, by area.

Each takes a session and a ``source``, which is a folder of tables or a ``Warehouse``, and returns a
DataFrame. Jobs that store something also take a ``target`` folder; without one they do a trial run
in a scratch folder that goes away with the application.
"""
