"""Network views of the flight and passenger graphs: components, reach, importance and journeys."""
