"""Models, loads, reports and analyses composed from the operators."""
