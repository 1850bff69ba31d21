"""Predefined queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Each query derives its dependencies from the inputs. Queries that write tables do so in a new
warehouse under the session's shared folder, and read the result back. The ``sql`` folder contains
plain SQL reference implementations of most queries, which the tests compare against.
"""
