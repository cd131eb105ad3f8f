"""Jobs that train models on accounting data and past controller decisions."""
