-- Station names in Serbian Latin script: digraphs first, then one-to-one letters.
SELECT id, name,
       translate(replace(replace(replace(replace(replace(replace(name,
         'Љ','Lj'),'Њ','Nj'),'Џ','Dž'),'љ','lj'),'њ','nj'),'џ','dž'),
         'АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш',
         'ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš') AS latin
FROM stations
