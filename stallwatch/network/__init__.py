"""Graph analyses of reps, hospitals and doctors, linked by assignments and meetings."""
