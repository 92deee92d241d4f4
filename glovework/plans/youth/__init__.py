"""Youth goalkeeping pipelines for rosters, training, attendance and body measurements across academies.

Stored columns keep the coaches' German terms: Übung (exercise), Dauer (duration), Verhalten (behaviour),
Spielsituation (game situation), Stufe (age level), anwesend (present) and Abwesenheitsgrund (reason for absence).
"""
