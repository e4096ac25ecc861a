"""DataFrame -> DataFrame steps: file checks, row cleaning, conflicts, reports, profiles."""
