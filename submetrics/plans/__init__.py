"""Jobs over a stored data set: each takes a session and the folder of the tables."""
