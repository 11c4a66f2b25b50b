"""Query plans: one function per question the library answers."""
