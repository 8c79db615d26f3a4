"""Jobs that apply the supplier's change feed to current places, their history and dimensions."""
