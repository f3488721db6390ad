"""Table operators: reachability, change detection, planning, merge
prediction, check results and report formatting."""
