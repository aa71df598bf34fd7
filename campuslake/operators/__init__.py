"""Table operators built from DataFrame primitives: validation, last-wins, upserts, positions, ranking."""
