"""forklens: fork-divergence analytics on Spark.

Given exported commit history as tables (commits, parent edges, file
snapshots, refs, forks and their watch lists), forklens works out for many
repositories at once which upstream commits each fork lacks, which of them
touch watched files, how to split the backlog into merge batches, which paths
would conflict and how a policy settles them, and where recorded check results
stop the catch-up.  Every operator is a plain DataFrame function; nothing here
modifies a repository.
"""

__version__ = "0.1.0"
