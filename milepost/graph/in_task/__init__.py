"""NumPy routines that run inside a Spark task on a size-bounded shard of links.

Each routine processes a single shard. These modules must not import the rest of the library, so that
they can be serialized into a task's closure and run on executors that do not have it installed.
"""
