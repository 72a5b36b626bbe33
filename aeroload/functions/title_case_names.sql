-- Transliterated station names, title-cased with words split at single spaces.
WITH t AS (
  SELECT id, translate(replace(replace(replace(replace(replace(replace(name,
         'Љ','Lj'),'Њ','Nj'),'Џ','Dž'),'љ','lj'),'њ','nj'),'џ','dž'),
         'АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш',
         'ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš') AS latin
  FROM stations
)
SELECT id, latin, array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(latin, ' ')], ' ') AS titled
FROM t
