"""Near-duplicate document detection using a Chosen Path similarity join (Christiani, Pagh, Sivertsen, 2018)."""
