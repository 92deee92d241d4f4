"""Ice hockey: daily snapshots of each league's goalie totals, the history built from them, and reports."""
